WITH lines AS (
    SELECT acc_no, date_trunc('month', txn_date)::DATE AS txn_month,
        coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0) AS amount
    FROM ledger_txn
    WHERE acc_no IS NOT NULL AND txn_date IS NOT NULL
), spans AS (
    SELECT acc_no, min(txn_month) AS opened, max(max(txn_month)) OVER () AS closed
    FROM lines GROUP BY acc_no
), calendar AS (
    SELECT acc_no, unnest(generate_series(opened, closed, INTERVAL 1 MONTH))::DATE AS txn_month
    FROM spans
), months AS (
    SELECT acc_no, txn_month, count(amount) AS line_count, coalesce(sum(amount), 0) AS moved
    FROM calendar LEFT JOIN lines USING (acc_no, txn_month)
    GROUP BY ALL
)
SELECT acc_no, txn_month, line_count,
    (sum(moved) OVER account - moved)::DECIMAL(28, 2) AS opening,
    moved::DECIMAL(28, 2) AS movement,
    (sum(moved) OVER account)::DECIMAL(28, 2) AS closing
FROM months
WINDOW account AS (PARTITION BY acc_no ORDER BY txn_month)
