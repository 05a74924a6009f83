WITH dim AS (SELECT DISTINCT account_code, category1, category2 FROM expense_categories)
SELECT time_group, dim.category2 AS category, CAST(sum(amount) AS DOUBLE) AS total
FROM scope s JOIN dim ON s.account_code = dim.account_code
WHERE s.account_code > 300 AND dim.category1 = 'Celebrations' AND dim.category2 IS NOT NULL
GROUP BY ALL
