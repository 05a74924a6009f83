SELECT bank_transaction_id, date, name, account_code, directional_total
FROM ledger
WHERE account_name = 'Staff Salaries'
  AND CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
           THEN year(date) ELSE year(date) + 1 END IN (2023, 2024)
