WITH winners AS (
    SELECT * FROM ledger_puts
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY put_at DESC, put_id DESC) = 1
), lines AS (
    SELECT * FROM winners
    UNION ALL BY NAME
    SELECT * FROM ledger_txn ANTI JOIN winners USING (txn_id)
)
SELECT acc_no, count(*) AS line_count,
    sum(coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0))::DECIMAL(28, 2)
        AS balance,
    max(put_at) AS last_put_at
FROM lines
GROUP BY ALL
