-- landed: SELECT * FROM bank_txns WHERE updated_utc <= TIMESTAMP '2024-06-30 00:00:00'
SELECT * FROM ledger
