WITH readings AS (
    SELECT *, trim(tdate, ' ') AS bare,
        CASE
            WHEN regexp_full_match(bare, '\d\d?-[A-Za-z]{3}-\d\d')
                THEN try_strptime(bare[:-3] || '20' || bare[-2:], '%d-%b-%Y')
            WHEN regexp_full_match(bare, '\d\d?-[A-Za-z]{3}-\d{4}')
                THEN try_strptime(bare, '%d-%b-%Y')
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
        END AS meant
    FROM source_txn
    WHERE trn_amount > 0 AND NOT regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
)
SELECT trn_ref_id, code, strftime(meant, '%d-%b-%y') AS tdate, trn_amount, vat, excise_duty,
    file_key, readings.tdate AS sent_as
FROM readings
ANTI JOIN ledger_txn ON source_system_id = 2 AND source_system_txn_id = trn_ref_id
WHERE year(meant) BETWEEN 2000 AND 2099
