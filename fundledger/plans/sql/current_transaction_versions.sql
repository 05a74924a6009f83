SELECT page, bank_transaction_id, type, status, contact, date_string, sub_total, total, bank_account,
       line_items, updated_utc
FROM current_versions
