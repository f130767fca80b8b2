WITH named AS (
    SELECT *, 'failed_' || split_part(string_split(file_key, '/')[-1], '.', 1) AS folder
    FROM source_txn
)
SELECT DISTINCT
    'failed_transactions/'
        || if(strlen(folder) > 255 OR contains(folder, chr(0)), 'unnameable_' || md5(folder), folder)
        AS reject_path,
    file_key, trn_ref_id, code, tdate, trn_amount, vat, excise_duty
FROM named
WHERE file_key ILIKE '%.parquet' AND (tdate IS NULL OR trn_amount IS NULL OR trn_amount <= 0)
