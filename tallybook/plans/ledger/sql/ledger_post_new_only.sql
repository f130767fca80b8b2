WITH sales AS (
    SELECT *,
        CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
            THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
        END AS txn_date,
        row_number() OVER () AS copy_no
    FROM source_txn
    WHERE tdate IS NOT NULL AND trn_amount > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trn_ref_id
        ORDER BY file_key, tdate, trn_amount, vat NULLS FIRST, excise_duty NULLS FIRST,
            code NULLS FIRST
    )
), postings AS (
    SELECT *, unnest([1, 2, 3]) AS posting_no, unnest([trn_amount, vat, excise_duty]) AS txn_amt,
        unnest(['furniture_sale_amt', 'gst', 'custom_duty']) AS acc_name
    FROM sales
), numbers AS (
    SELECT acc_name, max(acc_no) AS acc_no FROM accounts GROUP BY ALL
)
SELECT (SELECT coalesce(max(txn_id), 0) FROM ledger_txn) + row_number() OVER (
        ORDER BY txn_date NULLS FIRST, trn_ref_id, code NULLS FIRST, trn_amount, vat NULLS FIRST,
            excise_duty NULLS FIRST, file_key, copy_no, posting_no
    ) AS txn_id,
    trn_ref_id AS source_system_txn_id, code AS voucher_code, 'C' AS txn_type, txn_date, acc_no,
    txn_amt, 2::BIGINT AS source_system_id
FROM postings LEFT JOIN numbers USING (acc_name)
WHERE NOT EXISTS (
    SELECT 1 FROM ledger_txn AS held
    WHERE held.source_system_id = 2 AND held.source_system_txn_id = postings.trn_ref_id
        AND held.acc_no IS NOT DISTINCT FROM numbers.acc_no
)
