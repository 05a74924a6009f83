SELECT time_group,
       CASE WHEN contains(account_name, 'Internal') THEN 'Internal' ELSE 'External' END AS source,
       CAST(sum(amount) AS DOUBLE) AS total
FROM scope
WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199)
GROUP BY ALL
