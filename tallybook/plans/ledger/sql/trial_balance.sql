WITH lines AS (
    SELECT coalesce(acc_type, 'unknown') AS acc_type, acc_no, acc_name, txn_id, txn_type, txn_amt
    FROM ledger_txn FULL JOIN accounts USING (acc_no)
), levels AS (
    SELECT ['account', 'type', 'total'][1 + grouping(acc_type) + grouping(acc_no)] AS row_level,
        acc_type, acc_no, acc_name, count(txn_id) AS line_count,
        coalesce(sum(txn_amt) FILTER (txn_type = 'C'), 0)::DECIMAL(28, 2) AS credits,
        coalesce(sum(txn_amt) FILTER (txn_type = 'D'), 0)::DECIMAL(28, 2) AS debits
    FROM lines
    GROUP BY GROUPING SETS ((acc_type, acc_no, acc_name), (acc_type), ())
)
SELECT *, (credits - debits)::DECIMAL(28, 2) AS balance FROM levels
