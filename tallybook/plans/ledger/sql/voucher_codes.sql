WITH coded AS (
    SELECT trn_ref_id, upper(md5(trn_ref_id)[:10]) AS voucher_code, count(*) AS source_rows
    FROM source_txn GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY voucher_code) AS refs_with_code FROM coded
