WITH runs AS (
    SELECT DISTINCT event_id, event_time, records[1].s3.object.key AS file_key,
        regexp_extract(lower(file_key), '\.(parquet|avro)$', 1) AS file_format
    FROM arrival_events
    WHERE records[1].s3.bucket.name IS NOT NULL AND file_format <> ''
), distinct_rows AS (
    SELECT *, coalesce(tdate IS NOT NULL AND trn_amount > 0, false) AS good, count(*) AS copies
    FROM source_txn GROUP BY ALL
), counted AS (
    SELECT event_id, event_time, runs.file_key, file_format,
        coalesce(sum(copies), 0)::BIGINT AS rows_read,
        count(*) FILTER (NOT good) AS rows_rejected,
        coalesce(3 * sum(copies) FILTER (good), 0)::BIGINT AS lines_posted
    FROM runs
    LEFT JOIN distinct_rows ON runs.file_key = distinct_rows.file_key AND file_format = 'parquet'
    GROUP BY ALL
), numbered AS (
    SELECT *, (SELECT coalesce(max(txn_id), 0) FROM ledger_txn)
        + (sum(lines_posted) OVER (ORDER BY event_time, event_id))::BIGINT AS highest
    FROM counted
)
SELECT event_id, file_key, file_format, rows_read, rows_rejected, lines_posted,
    CASE WHEN lines_posted > 0 THEN highest - lines_posted + 1 END AS first_txn_id,
    CASE WHEN lines_posted > 0 THEN highest END AS last_txn_id
FROM numbered
