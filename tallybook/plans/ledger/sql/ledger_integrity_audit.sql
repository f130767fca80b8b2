WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY source_system_id, source_system_txn_id) AS sale_lines,
        acc_no IN (SELECT acc_no FROM accounts) AS known_account,
        source_system_id IN (SELECT system_id FROM source_systems) AS known_system
    FROM ledger_txn
), checked AS (
    SELECT txn_id, unnest([
        CASE WHEN source_system_txn_id IS NULL THEN 'missing_reference' END,
        CASE WHEN txn_date IS NULL THEN 'missing_date' END,
        CASE WHEN txn_amt IS NULL THEN 'missing_amount' END,
        CASE WHEN txn_amt < 0 THEN 'negative_amount' END,
        CASE WHEN coalesce(txn_type, '') NOT IN ('C', 'D') THEN 'bad_type' END,
        CASE WHEN known_account IS NOT TRUE THEN 'unknown_account' END,
        CASE WHEN known_system IS NOT TRUE THEN 'unknown_system' END,
        CASE WHEN source_system_id IS NOT NULL AND source_system_txn_id IS NOT NULL
            AND sale_lines % 3 <> 0 THEN 'incomplete_posting' END
    ]) AS finding
    FROM lines
)
SELECT * FROM checked WHERE finding IS NOT NULL
