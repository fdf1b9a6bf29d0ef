-- Clipped log loss, Brier score and positive rate of classification runs.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL)
SELECT run_id, eval_set,
       avg(-(label * ln(least(greatest(score, 1e-9), 1 - 1e-9)) + (1 - label) * ln(1 - least(greatest(score, 1e-9), 1 - 1e-9)))) AS log_loss,
       avg((score - label) * (score - label)) AS brier, avg(label) AS positive_rate
FROM d WHERE task = 'classification' GROUP BY run_id, eval_set
