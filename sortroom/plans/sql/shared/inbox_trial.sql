-- uses: intent_rows
SELECT *, 0 AS trial, 1.0::DOUBLE AS alpha
FROM (
    SELECT example_id, application_id, use_case_id, sentence, true AS trains
    FROM intent_rows
    WHERE fold <> 3
    UNION ALL
    SELECT DISTINCT mail_id, application_id, NULL, body, false FROM inbox_mails
)
