-- Exact ROC AUC per (run_id, eval_set) of classification runs; ties count one half.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL), c AS (
    SELECT run_id, eval_set, score, sum(label) AS pos, sum(1 - label) AS neg
    FROM d WHERE task = 'classification' GROUP BY run_id, eval_set, score
), cum AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, eval_set ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM c
)
SELECT run_id, eval_set, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY run_id, eval_set
