WITH placed AS (
    SELECT txn_id, txn_id - row_number() OVER (ORDER BY txn_id) AS island FROM ledger_txn
), runs AS (
    SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS line_count
    FROM placed GROUP BY island
)
SELECT *, lead(first_txn_id) OVER (ORDER BY first_txn_id) - last_txn_id - 1 AS gap_after,
    max(last_txn_id) OVER () + 1 AS next_free_id
FROM runs
