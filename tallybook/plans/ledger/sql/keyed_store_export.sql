WITH items AS (
    SELECT 'ledger_txn' AS target_table, txn_id AS item_key, COLUMNS(*)::TEXT FROM ledger_txn
    UNION ALL BY NAME
    SELECT 'accounts' AS target_table, acc_no AS item_key, COLUMNS(*)::TEXT FROM accounts
    UNION ALL BY NAME
    SELECT 'source_systems' AS target_table, system_id AS item_key, COLUMNS(*)::TEXT
    FROM source_systems
)
SELECT target_table, item_key, attribute_name,
    if(attribute_name IN ('txn_id', 'acc_no', 'txn_amt', 'source_system_id', 'system_id'), 'N', 'S')
        AS type_tag,
    value_text
FROM (
    UNPIVOT items ON COLUMNS(* EXCLUDE (target_table, item_key))
    INTO NAME attribute_name VALUE value_text
)
