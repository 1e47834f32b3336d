-- uses: routed_inbox
SELECT use_case_id,
       to_timestamp(3600 * floor(epoch(coalesce(sent_at, received_at)) / 3600)) AS hour_start,
       application_id, count(*) AS mails, count(*) FILTER (log_odds < -1e-9) AS doubtful,
       count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late
FROM routed_inbox
WHERE use_case_id IS NOT NULL
GROUP BY ALL
