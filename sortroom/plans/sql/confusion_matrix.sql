-- uses: confusion_matrix_by_document
SELECT model_id, row_label, column_label, corpus_n AS n FROM confusion_matrix_by_document
