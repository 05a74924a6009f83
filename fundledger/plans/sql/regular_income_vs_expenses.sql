SELECT time_group, classification, CAST(sum(amount) AS DOUBLE) AS total
FROM scope
WHERE contains(account_name, 'Regular') OR classification = 'Expenses'
GROUP BY ALL
