-- Precision, recall and lift in the first min(k, n) rows by score, ties by row_id.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL), r AS (
    SELECT run_id, eval_set, label, row_number() OVER (PARTITION BY run_id, eval_set ORDER BY score DESC, row_id) AS rn,
           count(*) OVER (PARTITION BY run_id, eval_set) AS n, sum(label) OVER (PARTITION BY run_id, eval_set) AS p
    FROM d WHERE task = 'classification'
), k AS (SELECT unnest([100, 500, 1000]) AS k), h AS (
    SELECT run_id, eval_set, k, any_value(n) AS n, any_value(p) AS p, sum(CASE WHEN rn <= k THEN label ELSE 0 END) AS hits
    FROM r, k GROUP BY run_id, eval_set, k
)
SELECT run_id, eval_set, CAST(k AS INTEGER) AS k,
       CASE WHEN p > 0 THEN hits / least(n, k) ELSE 0 END AS precision,
       CASE WHEN p > 0 THEN hits / p ELSE 0 END AS recall,
       CASE WHEN p > 0 THEN (hits / least(n, k)) / (p / n) ELSE 0 END AS lift
FROM h
