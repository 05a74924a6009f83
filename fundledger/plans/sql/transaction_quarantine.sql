SELECT bank_transaction_id, reason, page, updated_utc FROM quarantine
