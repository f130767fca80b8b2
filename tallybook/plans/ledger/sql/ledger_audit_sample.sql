WITH sized AS (
    SELECT *, (100 * abs(coalesce(txn_amt, 0))::DECIMAL(28, 2))::HUGEINT AS cents FROM ledger_txn
), running AS (
    SELECT *, sum(cents) OVER (ORDER BY txn_id) AS cents_so_far FROM sized
)
SELECT txn_id, acc_no, txn_amt,
    (cents_so_far::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS running_amount,
    (cents_so_far // 1000000 - (cents_so_far - cents) // 1000000)::BIGINT AS hits
FROM running
WHERE hits > 0
