-- uses: intent_rows, route_mails
WITH learnt AS (
    SELECT application_id, use_case_id, count(*) AS trained
    FROM intent_rows
    WHERE fold <> 3
    GROUP BY ALL
), counted AS (
    SELECT application_id, use_case_id, trained, count(mail_id) AS routed,
           count(*) FILTER (log_odds < -1e-9) AS doubtful
    FROM learnt LEFT JOIN route_mails USING (application_id, use_case_id)
    GROUP BY ALL
)
SELECT *, 100 * trained / sum(trained) OVER peers AS trained_pct,
       100 * routed / nullif(sum(routed) OVER peers, 0) AS routed_pct,
       routed_pct - trained_pct AS shift_pct
FROM counted
WINDOW peers AS (PARTITION BY application_id)
