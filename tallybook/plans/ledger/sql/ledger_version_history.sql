WITH states AS (
    SELECT DISTINCT * FROM ledger_puts WHERE txn_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM ledger_txn
), packed AS (
    SELECT *,
        (source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt, source_system_id)
            AS line
    FROM states
), changes AS (
    SELECT * FROM packed
    QUALIFY line IS DISTINCT FROM
        lag(line) OVER (PARTITION BY txn_id ORDER BY put_at NULLS FIRST, put_id)
)
SELECT txn_id, row_number() OVER versions AS version_no, put_at AS valid_from,
    lead(put_at) OVER versions AS valid_to,
    source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt, source_system_id
FROM changes
WINDOW versions AS (PARTITION BY txn_id ORDER BY put_at NULLS FIRST, put_id)
