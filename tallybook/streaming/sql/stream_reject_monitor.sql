WITH files AS (
    SELECT file_key, count(*) AS txn_rows,
        count(tdate) FILTER (trn_amount > 0) AS valid_rows,
        count(*) - count(tdate) AS missing_date,
        count(tdate) FILTER (trn_amount IS NULL) AS missing_amount,
        count(tdate) FILTER (trn_amount <= 0) AS amount_not_positive,
        sum(if(tdate IS NOT NULL AND trn_amount > 0, trn_amount, 0))::DECIMAL(28, 2) AS valid_amount
    FROM source_txn GROUP BY ALL
)
SELECT *, (txn_rows - valid_rows) / txn_rows AS reject_share,
    txn_rows >= 10 AND 5 * (txn_rows - valid_rows) > txn_rows AS alert
FROM files
