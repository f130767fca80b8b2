WITH named AS (
    SELECT event_id, records[1].s3.object.key AS first_key,
        unnest([record.s3.object.key FOR record IN records]) AS file_key
    FROM arrival_events
), announced AS (
    SELECT file_key, count(DISTINCT event_id) AS events,
        count(DISTINCT event_id) FILTER (first_key = file_key) AS firsts
    FROM named WHERE file_key IS NOT NULL GROUP BY ALL
), landed AS (
    SELECT file_key, count(*) AS held FROM source_txn GROUP BY ALL
)
SELECT file_key,
    CASE
        WHEN file_key ILIKE '%.parquet' THEN 'parquet'
        WHEN file_key ILIKE '%.avro' THEN 'avro'
        ELSE 'other'
    END AS file_format,
    coalesce(events, 0) AS event_count, coalesce(firsts, 0) AS first_record_events,
    coalesce(held, 0) AS source_rows,
    CASE
        WHEN events IS NULL THEN 'unannounced'
        WHEN file_format <> 'parquet' THEN 'not_read'
        WHEN firsts = 0 THEN 'missed'
        WHEN held IS NULL THEN 'empty'
        WHEN firsts > 1 THEN 'posted_again'
        ELSE 'posted_once'
    END AS status
FROM announced FULL JOIN landed USING (file_key)
