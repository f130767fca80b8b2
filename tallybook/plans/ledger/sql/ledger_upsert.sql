WITH winners AS (
    SELECT * FROM ledger_puts
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY put_at DESC, put_id DESC) = 1
)
SELECT * EXCLUDE (put_id, put_at), put_id,
    if(txn_id IN (SELECT txn_id FROM ledger_txn), 'replaced', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM ledger_txn ANTI JOIN winners USING (txn_id)
