-- uses: catalog_records as csv_records, csv_fields
WITH judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 7 THEN 'bad_record'
        WHEN len([x FOR x IN [f[1], f[6], f[7]]
                  IF x IS NOT NULL AND try_cast(regexp_extract(x, '^[0-9]+$') AS BIGINT) IS NULL]) > 0
            THEN 'bad_number'
        WHEN f[3] NOT IN ('True', 'False') THEN 'bad_status'
        WHEN len([x FOR x IN f[4:5] IF x IS NOT NULL AND NOT coalesce(
                regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:[0-5]\d)?')
                AND try_cast(x[:19] AS TIMESTAMP)::VARCHAR = x[:19]
                AND regexp_extract(x, '[+-]([0-9:]+)$', 1) <= '18:00', false)]) > 0
            THEN 'bad_time'
    END AS reject_reason, CASE WHEN reject_reason IS NULL THEN f END AS kept
    FROM csv_fields
    WHERE f IS DISTINCT FROM ['id', 'name', 'status', 'created', 'updated', 'use_case_id', 'user_id']
)
SELECT record_id, kept[1]::BIGINT AS entity_id, kept[2] AS entity_name, kept[3] = 'True' AS status,
       kept[4]::TIMESTAMPTZ AS created, kept[5]::TIMESTAMPTZ AS updated,
       kept[6]::BIGINT AS use_case_id, kept[7]::BIGINT AS user_id, reject_reason
FROM judged
