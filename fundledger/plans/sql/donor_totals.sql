SELECT time_group, name, CAST(sum(amount) AS DOUBLE) AS total
FROM scope
WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL
GROUP BY time_group, name
