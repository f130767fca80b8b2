WITH copies AS (
    SELECT *,
        min(txn_id) OVER (
            PARTITION BY source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt,
                source_system_id
        ) AS original_txn_id
    FROM ledger_txn
    WHERE source_system_txn_id IS NOT NULL AND txn_type IN ('C', 'D')
)
SELECT (SELECT max(txn_id) FROM ledger_txn) + row_number() OVER (ORDER BY copies.txn_id) AS txn_id,
    source_system_txn_id, voucher_code, if(txn_type = 'C', 'D', 'C') AS txn_type, txn_date, acc_no,
    txn_amt, source_system_id, copies.txn_id AS reverses_txn_id, original_txn_id
FROM copies
WHERE copies.txn_id > original_txn_id
