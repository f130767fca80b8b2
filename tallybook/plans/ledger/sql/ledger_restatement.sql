WITH winners AS (
    SELECT * FROM ledger_puts
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY put_at DESC, put_id DESC) = 1
), sides AS (
    SELECT *, false AS is_after FROM ledger_txn
    UNION ALL
    SELECT *, true FROM ledger_txn ANTI JOIN winners USING (txn_id)
    UNION ALL
    SELECT * EXCLUDE (put_id, put_at), true FROM winners
), signed AS (
    SELECT *, coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0) AS amount
    FROM sides
), compared AS (
    SELECT acc_no, date_trunc('month', txn_date)::DATE AS txn_month,
        count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
        sum(if(is_after, 0, amount))::DECIMAL(28, 2) AS amount_before,
        sum(if(is_after, amount, 0))::DECIMAL(28, 2) AS amount_after
    FROM signed GROUP BY ALL
)
SELECT *, (amount_after - amount_before)::DECIMAL(28, 2) AS amount_change
FROM compared
WHERE lines_before <> lines_after OR amount_before <> amount_after
