SELECT DISTINCT account_name
FROM ledger
WHERE CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
           THEN year(date) ELSE year(date) + 1 END IN (2023, 2024)
ORDER BY account_name
