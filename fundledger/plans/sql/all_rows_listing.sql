SELECT bank_transaction_id, date, time_group, name, congregation, account_code, account_name,
       account_description, sub_total, giftaid_multiplier, directional_total
FROM scope ORDER BY date
