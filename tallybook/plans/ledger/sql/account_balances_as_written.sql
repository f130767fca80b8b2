WITH states AS (
    SELECT *,
        (source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt, source_system_id)
            AS line,
        coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0) AS signed
    FROM (FROM ledger_puts WHERE txn_id IS NOT NULL UNION ALL BY NAME FROM ledger_txn)
), changes AS (
    SELECT *, lag(acc_no) OVER writes AS old_acc_no, lag(signed) OVER writes AS old_signed
    FROM states
    WINDOW writes AS (PARTITION BY txn_id ORDER BY put_at NULLS FIRST, put_id)
    QUALIFY line IS DISTINCT FROM lag(line) OVER writes
), moves AS (
    SELECT acc_no, put_at::DATE AS written_on, 1 AS lines, signed FROM changes
    UNION ALL
    SELECT old_acc_no, put_at::DATE, -1, -old_signed FROM changes WHERE old_signed IS NOT NULL
)
SELECT acc_no, written_on, (sum(sum(lines)) OVER so_far)::BIGINT AS line_count,
    sum(signed)::DECIMAL(28, 2) AS movement,
    (sum(sum(signed)) OVER so_far)::DECIMAL(28, 2) AS balance
FROM moves
GROUP BY acc_no, written_on
WINDOW so_far AS (PARTITION BY acc_no ORDER BY written_on NULLS FIRST)
