WITH sent AS (
    SELECT trn_ref_id, count(*) AS sales,
        sum(trn_amount) + coalesce(sum(vat), 0) + coalesce(sum(excise_duty), 0) AS owed
    FROM (SELECT DISTINCT * EXCLUDE (file_key) FROM source_txn)
    WHERE tdate IS NOT NULL AND trn_amount > 0
    GROUP BY ALL
), posted AS (
    SELECT source_system_txn_id AS trn_ref_id, count(*) AS lines, sum(txn_amt) AS booked
    FROM ledger_txn
    WHERE source_system_id = 2 AND source_system_txn_id IS NOT NULL
    GROUP BY ALL
)
SELECT trn_ref_id, coalesce(sales, 0) AS source_rows, coalesce(lines, 0) AS ledger_lines,
    coalesce(owed, 0)::DECIMAL(28, 2) AS source_amount,
    coalesce(booked, 0)::DECIMAL(28, 2) AS ledger_amount,
    (source_amount - ledger_amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN lines IS NULL THEN 'not_posted'
        WHEN sales IS NULL THEN 'no_source'
        WHEN lines <> 3 * sales THEN 'line_count_differs'
        WHEN difference <> 0 THEN 'amount_differs'
        ELSE 'matched'
    END AS status
FROM sent FULL JOIN posted USING (trn_ref_id)
