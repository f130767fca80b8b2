WITH notifications AS (
    SELECT date_trunc('hour', event_time) AS window_start,
        coalesce([record.s3.object.key FOR record IN records], []) AS named
    FROM (SELECT DISTINCT * FROM arrival_events)
)
SELECT window_start, count(*) AS event_count, count(*) FILTER (len(named) = 0) AS empty_events,
    sum(len([k FOR k IN named IF k ILIKE '%.parquet']))::BIGINT AS parquet_files,
    sum(len([k FOR k IN named IF k ILIKE '%.avro']))::BIGINT AS avro_files,
    sum(len([k FOR k IN named IF NOT (k ILIKE '%.parquet' OR k ILIKE '%.avro')]))::BIGINT
        AS other_files,
    sum(len(named) - list_count(named))::BIGINT AS broken_records
FROM notifications
GROUP BY ALL
