-- uses: judged_examples
SELECT * FROM judged_examples WHERE reject_reason IS NULL
