WITH decoded AS (
    SELECT put_id, target_table, CASE WHEN json_valid(item_json) THEN item_json END AS item,
        CASE target_table
            WHEN 'accounts' THEN item ->> '$.acc_no.N'
            WHEN 'source_systems' THEN item ->> '$.system_id.N'
        END AS digits
    FROM master_puts
), good AS (
    SELECT *, try_cast(digits AS BIGINT) AS item_key
    FROM decoded WHERE regexp_full_match(digits, '[0-9]{1,18}')
), writes AS (
    SELECT target_table, item_key, item ->> '$.acc_name.S' AS item_name,
        item ->> '$.acc_desc.S' AS acc_desc, item ->> '$.acc_type.S' AS acc_type, put_id
    FROM good WHERE target_table = 'accounts'
    UNION ALL
    SELECT target_table, item_key, item ->> '$.system_name.S', NULL, NULL, put_id
    FROM good WHERE target_table = 'source_systems'
    UNION ALL
    SELECT 'accounts', acc_no, acc_name, acc_desc, acc_type, NULL FROM accounts
    UNION ALL
    SELECT 'source_systems', system_id, system_name, NULL, NULL, NULL FROM source_systems
)
SELECT * FROM writes
QUALIFY row_number() OVER (PARTITION BY target_table, item_key ORDER BY put_id DESC NULLS LAST) = 1
