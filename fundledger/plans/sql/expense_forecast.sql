WITH dim AS (SELECT DISTINCT account_code, category1 FROM expense_categories),
h AS (
    SELECT dim.category1 AS category, congregation, strftime(date, '%Y-%m') AS month,
           sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS exact
    FROM ledger l JOIN dim ON l.account_code = dim.account_code
    WHERE congregation IN ('Riverside') AND l.account_code > 300 AND l.account_code <> 4105
    GROUP BY ALL
), recent AS (
    SELECT month, row_number() OVER (ORDER BY month DESC) AS pos FROM (SELECT DISTINCT month FROM h)
    QUALIFY pos <= 12
), sums AS (
    SELECT category, congregation, coalesce(sum(exact) FILTER (WHERE pos <= 11), 0) AS s11
    FROM h LEFT JOIN recent USING (month)
    GROUP BY category, congregation
)
SELECT s.category, s.congregation,
       coalesce(sv.monthly_forecast, CAST(s11 AS DOUBLE) / 12) AS monthly_forecast
FROM sums s
LEFT JOIN (SELECT DISTINCT category, congregation, monthly_forecast FROM expense_forecast_saved) sv
  ON s.category = sv.category AND s.congregation = sv.congregation
ORDER BY monthly_forecast DESC
