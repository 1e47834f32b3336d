-- uses: confusion_matrix
SELECT model_id, row_label,
       list(column_label ORDER BY column_label = 'others', column_label) AS column_labels,
       list(n ORDER BY column_label = 'others', column_label) AS counts, sum(n)::BIGINT AS row_total
FROM confusion_matrix
GROUP BY ALL
