-- Regression runs with non-negative labels and predictions, on the log scale ln(1 + v) and back on the
-- original scale: log R squared, negative log RMSE, MAE, R squared and the median absolute percentage error.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (
    SELECT run_id, eval_set, label AS y, score AS p, ln(1 + label) AS ly, ln(1 + score) AS lp
    FROM s WHERE score IS NOT NULL AND task = 'regression' AND label >= 0 AND score >= 0
)
SELECT run_id, eval_set,
       CASE WHEN var_pop(ly) > 0 THEN 1 - avg((ly - lp) * (ly - lp)) / var_pop(ly) END AS log_r2,
       -sqrt(avg((ly - lp) * (ly - lp))) AS neg_log_rmse,
       avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
       quantile_cont(abs(y - p) / greatest(y, 1), 0.5) AS median_ape
FROM d GROUP BY run_id, eval_set
