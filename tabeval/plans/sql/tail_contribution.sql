-- Share of the squared target mass at or above the 90th, 95th and 99th label percentiles.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL), v AS (SELECT * FROM d WHERE task = 'regression' AND eval_set = 'validation'),
t AS (
    SELECT run_id, unnest([90, 95, 99]) AS pct,
           unnest([quantile_cont(label, 0.90), quantile_cont(label, 0.95), quantile_cont(label, 0.99)]) AS threshold,
           sum(label * label) AS total
    FROM v GROUP BY run_id
)
SELECT t.run_id, CAST(t.pct AS INTEGER) AS pct, t.threshold, count(*) FILTER (WHERE v.label >= t.threshold) AS rows,
       CASE WHEN any_value(t.total) > 0 THEN coalesce(sum(v.label * v.label) FILTER (WHERE v.label >= t.threshold), 0) / any_value(t.total) ELSE 0 END AS share
FROM t JOIN v ON v.run_id = t.run_id GROUP BY t.run_id, t.pct, t.threshold
