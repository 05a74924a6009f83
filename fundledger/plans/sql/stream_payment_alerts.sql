-- landed: SELECT * REPLACE (bank_transaction_id || '@' || updated_utc AS bank_transaction_id) FROM bank_txns
SELECT split_part(bank_transaction_id, '@', 1) AS bank_transaction_id,
       CAST(split_part(bank_transaction_id, '@', 2) AS TIMESTAMP) AS updated_utc,
       date, name, congregation, account_code, account_name, directional_total
FROM ledger
WHERE directional_total < -3300
