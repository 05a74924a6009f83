WITH dim AS (SELECT DISTINCT account_code, category1, category2 FROM expense_categories),
acc AS (
    SELECT time_group, s.account_code, account_name, coalesce(dim.category1, 'Uncategorised') AS category,
           CAST(sum(amount) AS DOUBLE) AS total
    FROM scope s LEFT JOIN dim ON s.account_code = dim.account_code
    WHERE s.account_code > 300
    GROUP BY ALL
)
SELECT category, time_group, avg(total) AS mean_total FROM acc GROUP BY ALL
