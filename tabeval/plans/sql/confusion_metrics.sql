-- Confusion cells at threshold 0.5 and the rates derived from them.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL), c AS (
    SELECT run_id, eval_set,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn
    FROM d WHERE task = 'classification' GROUP BY run_id, eval_set
)
SELECT run_id, eval_set, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END AS fnr,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
FROM c
