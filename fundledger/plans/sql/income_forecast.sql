WITH h AS (
    SELECT name, congregation, strftime(date, '%Y-%m') AS month,
           sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS exact
    FROM ledger
    WHERE congregation IN ('Riverside') AND account_code BETWEEN 100 AND 259 AND name IS NOT NULL
    GROUP BY ALL
), recent AS (
    SELECT month, row_number() OVER (ORDER BY month DESC) AS pos FROM (SELECT DISTINCT month FROM h)
    QUALIFY pos <= 12
), sums AS (
    SELECT name, congregation,
           coalesce(sum(exact) FILTER (WHERE pos <= 11), 0) AS s11
    FROM h LEFT JOIN recent USING (month)
    GROUP BY name, congregation
)
SELECT s.name, s.congregation,
       coalesce(sv.monthly_forecast, CAST(s11 AS DOUBLE) / 12) AS monthly_forecast
FROM sums s
LEFT JOIN (SELECT DISTINCT name, congregation, monthly_forecast FROM income_forecast_saved) sv
  ON s.name = sv.name AND s.congregation = sv.congregation
ORDER BY monthly_forecast DESC
