WITH lines AS (
    SELECT *, coalesce(CASE txn_type WHEN 'C' THEN txn_amt WHEN 'D' THEN -txn_amt END, 0) AS amount
    FROM ledger_txn
    LEFT JOIN accounts USING (acc_no)
    LEFT JOIN source_systems ON system_id = source_system_id
), months AS (
    SELECT source_system_id, date_trunc('month', txn_date)::DATE AS txn_month, system_name,
        count(*) AS line_count,
        sum(if(acc_type = 'income', amount, 0))::DECIMAL(28, 2) AS income,
        sum(if(acc_name = 'gst', amount, 0))::DECIMAL(28, 2) AS gst,
        sum(if(acc_name = 'vat', amount, 0))::DECIMAL(28, 2) AS vat,
        sum(if(acc_name = 'custom_duty', amount, 0))::DECIMAL(28, 2) AS custom_duty,
        sum(if(acc_name = 'excise_duty', amount, 0))::DECIMAL(28, 2) AS excise_duty
    FROM lines GROUP BY ALL
)
SELECT *, (gst + vat + custom_duty + excise_duty)::DOUBLE / nullif(income, 0)::DOUBLE AS levy_ratio
FROM months
