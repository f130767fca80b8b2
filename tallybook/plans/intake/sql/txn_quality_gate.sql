SELECT *,
    CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
    END AS txn_date,
    CASE
        WHEN tdate IS NULL THEN 'missing_date'
        WHEN trn_amount IS NULL THEN 'missing_amount'
        WHEN trn_amount <= 0 THEN 'amount_not_positive'
        WHEN txn_date IS NULL THEN 'bad_date'
    END AS reject_reason
FROM source_txn
