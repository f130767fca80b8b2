SELECT rule_no, trn_ref_id AS source_system_txn_id, code AS voucher_code, txn_type,
    CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
    END AS txn_date,
    acc_no,
    CASE amount_column
        WHEN 'trn_amount' THEN trn_amount WHEN 'vat' THEN vat WHEN 'excise_duty' THEN excise_duty
    END AS txn_amt,
    source_system_id, if(acc_no IS NULL, 'unknown_account', 'posted') AS status
FROM posting_rules
LEFT JOIN (SELECT acc_name, max(acc_no) AS acc_no FROM accounts GROUP BY ALL) USING (acc_name)
JOIN source_txn ON tdate IS NOT NULL AND trn_amount > 0
WHERE txn_amt IS NOT NULL OR NOT skip_null
