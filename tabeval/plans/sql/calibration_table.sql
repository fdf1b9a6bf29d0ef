-- Calibration bins per classification run and evaluation set: edges are the distinct 0.2/0.4/0.6/0.8
-- score quantiles (linear interpolation); a row's bin is the number of edges strictly below its score.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL AND task = 'classification'), e AS (
    SELECT run_id, eval_set, list_distinct(quantile_cont(score, [0.2, 0.4, 0.6, 0.8])) AS edges FROM d GROUP BY run_id, eval_set
)
SELECT d.run_id, d.eval_set, CAST(len(list_filter(e.edges, lambda x: x < d.score)) AS INTEGER) AS bin, count(*) AS rows,
       avg(d.score) AS mean_score, avg(d.label) AS observed_rate
FROM d JOIN e ON d.run_id = e.run_id AND d.eval_set = e.eval_set
GROUP BY 1, 2, 3
