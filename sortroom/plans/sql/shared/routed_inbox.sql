-- uses: inbox_trial as texts, class_scores
SELECT m.*, use_case_id, log_odds
FROM (SELECT DISTINCT * FROM inbox_mails) m
LEFT JOIN class_scores ON example_id = mail_id AND is_predicted
