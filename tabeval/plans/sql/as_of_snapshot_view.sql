-- Snapshot rows loaded at or before the as-of instant, with the instant on each row.
SELECT row_id, account_id, snapshot_date, loaded_at, TIMESTAMP '2025-06-30 23:59:59' AS as_of
FROM account_snapshots WHERE loaded_at <= TIMESTAMP '2025-06-30 23:59:59'
