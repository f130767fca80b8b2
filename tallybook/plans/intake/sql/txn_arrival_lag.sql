WITH named AS (
    SELECT event_time, unnest([record.s3.object.key FOR record IN records]) AS file_key
    FROM arrival_events
), arrivals AS (
    SELECT file_key, min(event_time)::DATE AS arrived FROM named GROUP BY ALL
), sales AS (
    SELECT trn_amount, date_trunc('month', arrived)::DATE AS arrival_month,
        CASE WHEN regexp_full_match(tdate, '\d\d-[A-Za-z]{3}-\d\d')
            THEN try_strptime(tdate[:7] || '20' || tdate[8:], '%d-%b-%Y')::DATE
        END AS txn_date,
        (arrived - txn_date)::INT AS late
    FROM source_txn JOIN arrivals USING (file_key)
    WHERE trn_amount > 0 AND txn_date IS NOT NULL
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY arrival_month ORDER BY late) AS up_to,
        count(*) OVER (PARTITION BY arrival_month) AS in_month
    FROM sales
)
SELECT arrival_month, count(*) AS txn_rows,
    min(late) FILTER (100 * up_to >= 50 * in_month) AS median_lag,
    min(late) FILTER (100 * up_to >= 95 * in_month) AS p95_lag,
    max(late) AS max_lag, count(*) FILTER (late < 0) AS future_rows,
    count(*) FILTER (txn_date < arrival_month) AS prior_month_rows,
    sum(if(txn_date < arrival_month, trn_amount, 0))::DECIMAL(28, 2) AS prior_month_amount
FROM placed
GROUP BY ALL
