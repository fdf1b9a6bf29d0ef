-- Minimum, quartiles (linear interpolation), maximum, mean and population std of scores.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL)
SELECT run_id, eval_set, min(score) AS min, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.75) AS q3, max(score) AS max, avg(score) AS mean, stddev_pop(score) AS std
FROM d GROUP BY run_id, eval_set
