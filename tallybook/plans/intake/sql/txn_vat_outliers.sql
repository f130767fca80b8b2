WITH sales AS (
    SELECT *, vat::DOUBLE / trn_amount::DOUBLE AS vat_rate,
        CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
            THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
        END AS txn_date,
        date_trunc('month', txn_date)::DATE AS txn_month
    FROM source_txn
    WHERE trn_amount > 0 AND vat IS NOT NULL AND txn_date IS NOT NULL
), centred AS (
    SELECT *, median(vat_rate) OVER (PARTITION BY txn_month) AS median_rate FROM sales
)
SELECT trn_ref_id, file_key, txn_month, trn_amount, vat, vat_rate, median_rate,
    median(abs(vat_rate - median_rate)) OVER (PARTITION BY txn_month) AS spread
FROM centred
QUALIFY abs(vat_rate - median_rate) > 5 * spread
