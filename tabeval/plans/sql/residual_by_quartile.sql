-- Residuals of regression runs on validation by quartile bin of the prediction: edges are the distinct
-- 0.25/0.5/0.75 score quantiles (linear interpolation); a row's bin is the number of edges below its score.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (
    SELECT * FROM s WHERE score IS NOT NULL AND task = 'regression' AND eval_set = 'validation'
), e AS (
    SELECT run_id, list_distinct(quantile_cont(score, [0.25, 0.5, 0.75])) AS edges FROM d GROUP BY run_id
)
SELECT d.run_id, CAST(len(list_filter(e.edges, lambda x: x < d.score)) AS INTEGER) AS bin, count(*) AS rows,
       avg(d.label - d.score) AS mean_residual, avg(abs(d.label - d.score)) AS mae
FROM d JOIN e ON d.run_id = e.run_id
GROUP BY 1, 2
