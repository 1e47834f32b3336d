-- uses: routed_inbox
SELECT mail_id, application_id, use_case_id, log_odds FROM routed_inbox
