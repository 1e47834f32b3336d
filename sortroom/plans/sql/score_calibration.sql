-- uses: graded_hypotheses
SELECT model_id, score_bin, count(*) AS examples, count(*) FILTER (is_right) AS right_examples,
       avg(score) AS mean_score, avg(is_right::INT) AS right_share
FROM (
    SELECT *, len([t FOR t IN range(1, 10) IF t / 10 <= score])::INT AS score_bin
    FROM graded_hypotheses
    WHERE beam_rank = 1
)
GROUP BY ALL
