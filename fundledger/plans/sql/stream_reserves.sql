WITH m AS (SELECT strftime(date, '%Y-%m') AS month, sum(directional_total) AS net FROM ledger GROUP BY 1),
spine AS (
    SELECT strftime(d, '%Y-%m') AS month
    FROM (SELECT unnest(generate_series(
              CAST((SELECT min(month) FROM m) || '-01' AS DATE),
              CAST((SELECT max(month) FROM m) || '-01' AS DATE),
              INTERVAL 1 MONTH)) AS d)
)
SELECT spine.month,
       CAST(sum(coalesce(net, 0)) OVER (ORDER BY spine.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS running_total
FROM spine LEFT JOIN m ON spine.month = m.month
