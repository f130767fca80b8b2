WITH signed AS (
    SELECT *, coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0) AS amount
    FROM ledger_txn
)
SELECT txn_id, acc_no, txn_date, row_number() OVER account AS line_no,
    amount::DECIMAL(18, 2) AS signed_amt, (sum(amount) OVER account)::DECIMAL(28, 2) AS balance
FROM signed
WINDOW account AS (PARTITION BY acc_no ORDER BY txn_date NULLS FIRST, txn_id)
