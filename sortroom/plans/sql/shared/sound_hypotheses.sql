-- uses: judged_hypotheses
SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY score DESC, beam_pos) AS beam_rank
FROM judged_hypotheses
WHERE verdict = 'sound'
