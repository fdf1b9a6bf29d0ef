-- Each manifest against the rows of its batch; 30 is the snapshot table's column count.
WITH actual AS (SELECT batch_id, count(*) AS n FROM account_snapshots GROUP BY batch_id)
SELECT m.batch_id, CAST(m.row_count AS BIGINT) AS expected_rows, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       m.row_count = coalesce(a.n, 0) AS rows_match, m.column_count = 30 AS columns_match,
       m.row_count = coalesce(a.n, 0) AND m.column_count = 30 AS verified
FROM snapshot_manifests m LEFT JOIN actual a ON a.batch_id = m.batch_id
