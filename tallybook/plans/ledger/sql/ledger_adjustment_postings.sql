WITH arrivals AS (
    SELECT record.s3.object.key AS file_key, min(event_time) AS arrival
    FROM (SELECT event_time, unnest(records) AS record FROM arrival_events)
    GROUP BY ALL
), last_sent AS (
    SELECT *
    FROM source_txn LEFT JOIN arrivals USING (file_key)
    WHERE tdate IS NOT NULL AND trn_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY trn_ref_id
        ORDER BY arrival DESC NULLS LAST, file_key DESC, trn_amount DESC, vat DESC NULLS LAST,
            excise_duty DESC NULLS LAST
    ) = 1
), due AS (
    SELECT trn_ref_id AS source_system_txn_id,
        unnest(['furniture_sale_amt', 'gst', 'custom_duty']) AS acc_name,
        unnest([trn_amount, coalesce(vat, 0), coalesce(excise_duty, 0)])::DECIMAL(18, 2) AS due_amt
    FROM last_sent
), first_postings AS (
    SELECT source_system_txn_id, voucher_code, txn_date, source_system_id
    FROM ledger_txn
    WHERE source_system_id = 2
    QUALIFY row_number() OVER (PARTITION BY source_system_txn_id ORDER BY txn_id) = 1
), held AS (
    SELECT source_system_txn_id, acc_name,
        sum(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END) AS balance
    FROM ledger_txn JOIN accounts USING (acc_no)
    WHERE source_system_id = 2
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(balance, 0)::DECIMAL(28, 2) AS held_amt
    FROM due
    JOIN first_postings USING (source_system_txn_id)
    JOIN (SELECT acc_name, max(acc_no) AS acc_no FROM accounts GROUP BY ALL) USING (acc_name)
    LEFT JOIN held USING (source_system_txn_id, acc_name)
)
SELECT (SELECT max(txn_id) FROM ledger_txn)
        + row_number() OVER (ORDER BY source_system_txn_id, acc_no) AS txn_id,
    source_system_txn_id, voucher_code, if(due_amt > held_amt, 'C', 'D') AS txn_type, txn_date,
    acc_no, abs(due_amt - held_amt)::DECIMAL(18, 2) AS txn_amt, source_system_id, due_amt, held_amt
FROM compared
WHERE due_amt <> held_amt AND abs(due_amt - held_amt) < 10000000000000000
