SELECT time_group, source,
       CAST(sum(CASE WHEN contains(name, '&') THEN 2 ELSE 1 END) AS BIGINT) AS giver_count
FROM (
    SELECT DISTINCT time_group,
           CASE WHEN contains(account_name, 'Internal') THEN 'Internal' ELSE 'External' END AS source,
           name
    FROM scope
    WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL
)
GROUP BY time_group, source
