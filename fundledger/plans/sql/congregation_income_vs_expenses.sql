SELECT congregation, time_group, classification, CAST(sum(amount) AS DOUBLE) AS total
FROM scope GROUP BY ALL
