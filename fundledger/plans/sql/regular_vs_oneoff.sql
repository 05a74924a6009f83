SELECT time_group,
       CASE WHEN contains(account_name, 'Regular') THEN 'Regular' ELSE 'One-Off' END AS frequency,
       CAST(sum(amount) AS DOUBLE) AS total
FROM scope
WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199)
GROUP BY ALL
