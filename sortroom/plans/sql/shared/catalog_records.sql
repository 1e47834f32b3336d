SELECT * FROM catalog_csv
