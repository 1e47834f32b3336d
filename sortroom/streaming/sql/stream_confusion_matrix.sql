-- uses: confusion_matrix
SELECT * FROM confusion_matrix WHERE n > 0
