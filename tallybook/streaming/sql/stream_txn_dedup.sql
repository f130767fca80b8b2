SELECT DISTINCT trn_ref_id, code, tdate, trn_amount, vat, excise_duty FROM source_txn
