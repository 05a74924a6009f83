WITH dim AS (SELECT DISTINCT account_code, category1 FROM expense_categories),
spent AS (
    SELECT category1 AS category, congregation, strftime(date, '%Y-%m') AS month,
           sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS actual
    FROM ledger JOIN dim USING (account_code)
    WHERE congregation IS NOT NULL AND account_code > 300 AND account_code <> 4105 GROUP BY ALL
),
planned AS (
    SELECT DISTINCT category, congregation, month, CAST(budget AS DECIMAL(22,4)) AS budget
    FROM budgets WHERE try_strptime(month || '-01', '%Y-%m-%d') IS NOT NULL AND length(month) = 7
),
lines AS (
    SELECT category, congregation, month, coalesce(actual, 0) AS actual, coalesce(budget, 0) AS budget
    FROM spent FULL JOIN planned USING (category, congregation, month)
)
SELECT category, congregation, month, CAST(actual AS DOUBLE) AS actual, CAST(budget AS DOUBLE) AS budget,
       CAST(budget - actual AS DOUBLE) AS variance, CAST(sum(actual) OVER ytd AS DOUBLE) AS ytd_actual,
       CAST(sum(budget) OVER ytd AS DOUBLE) AS ytd_budget, CAST(sum(budget - actual) OVER ytd AS DOUBLE) AS ytd_variance
FROM lines WINDOW ytd AS (PARTITION BY category, congregation, left(month, 4) ORDER BY month)
