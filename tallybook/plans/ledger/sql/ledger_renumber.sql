SELECT txn_id, txn_date,
    max(txn_id) OVER () + row_number() OVER (ORDER BY txn_date NULLS FIRST, txn_id) AS new_txn_id
FROM ledger_txn
