WITH dim AS (SELECT DISTINCT account_code, category1 FROM expense_categories)
SELECT dim.category1 AS category, congregation, strftime(date, '%Y-%m') AS month,
       CAST(sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS DOUBLE) AS total
FROM ledger l JOIN dim ON l.account_code = dim.account_code
WHERE congregation IN ('Riverside') AND l.account_code > 300 AND l.account_code <> 4105
GROUP BY ALL
