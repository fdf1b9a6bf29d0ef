-- Error rates of the earlier and later half (by snapshot_date, then row_id; undated rows last) of each
-- classification run's validation rows.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (
    SELECT s.run_id, s.row_id, s.label, s.score, a.snapshot_date
    FROM s JOIN account_snapshots a ON a.row_id = s.row_id
    WHERE s.score IS NOT NULL AND s.task = 'classification' AND s.eval_set = 'validation'
), p AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_date NULLS LAST, row_id) - 1 AS pos,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM d
)
SELECT run_id, CASE WHEN pos < floor(n / 2) THEN 'early' ELSE 'late' END AS half, count(*) AS rows,
       avg(CASE WHEN (score >= 0.5) <> (label = 1) THEN 1.0 ELSE 0.0 END) AS error_rate,
       avg(label) AS actual_rate, avg(score) AS mean_score
FROM p GROUP BY 1, 2
