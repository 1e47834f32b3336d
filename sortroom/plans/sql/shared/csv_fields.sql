-- The fields of every record in the table that is passed as csv_records; null if it is no record.
SELECT *, CASE WHEN regexp_full_match(',' || csv_text, '(?:,(?:"(?:[^"]|"")*"|[^",\r\n]*))+') THEN [
    nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1)
] END AS f
FROM csv_records
