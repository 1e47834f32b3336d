-- uses: training_records as csv_records, csv_fields
WITH judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 4 THEN 'bad_record'
        WHEN f[4] IS NOT NULL AND try_cast(regexp_extract(f[4], '^[0-9]+$') AS BIGINT) IS NULL
            THEN 'bad_use_case'
    END AS reject_reason, CASE WHEN reject_reason IS NULL THEN f END AS kept
    FROM csv_fields
    WHERE f IS DISTINCT FROM ['id', 'sentence', 'entities', 'use_case_id']
)
SELECT record_id, application_id, kept[2] AS sentence, kept[3] AS entities,
       kept[4]::BIGINT AS use_case_id, reject_reason
FROM judged
