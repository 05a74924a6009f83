WITH b AS (SELECT time_group, sum(directional_total) AS net FROM scope GROUP BY time_group)
SELECT time_group,
       CAST(sum(net) OVER (ORDER BY CAST(time_group AS INTEGER) ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS running_total
FROM b
