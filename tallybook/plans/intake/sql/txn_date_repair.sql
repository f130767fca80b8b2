WITH unreadable AS (
    SELECT trn_ref_id, file_key, tdate, trim(tdate, ' ') AS bare,
        CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
            THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
        END AS txn_date
    FROM source_txn
    WHERE tdate IS NOT NULL AND txn_date IS NULL
), attempts AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(bare, '\d\d?-[A-Za-z]{3}-\d\d') THEN 'short_year'
            WHEN regexp_full_match(bare, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 'long_year'
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 'iso'
        END AS form,
        CASE form
            WHEN 'short_year' THEN try_strptime(bare[:-3] || '20' || bare[-2:], '%d-%b-%Y')
            WHEN 'long_year' THEN try_strptime(bare, '%d-%b-%Y')
            WHEN 'iso' THEN try_strptime(bare, '%Y-%m-%d')
        END::DATE AS reading
    FROM unreadable
)
SELECT trn_ref_id, file_key, tdate,
    CASE WHEN year(reading) BETWEEN 1900 AND 2099 THEN form END AS date_form,
    CASE WHEN year(reading) BETWEEN 1900 AND 2099 THEN reading END AS repaired_date
FROM attempts
