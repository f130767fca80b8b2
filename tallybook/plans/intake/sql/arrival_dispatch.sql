SELECT event_id, records[1].s3.bucket.name AS bucket, records[1].s3.object.key AS file_key,
    nullif(regexp_extract(lower(file_key), '\.(parquet|avro)$', 1), '') AS file_format,
    if(bucket IS NULL OR file_format IS NULL, 500, 200) AS status_code,
    CASE
        WHEN bucket IS NULL OR file_key IS NULL THEN 'malformed_event'
        WHEN file_format IS NULL THEN 'unsupported_format'
    END AS error_kind
FROM arrival_events
