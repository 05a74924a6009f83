SELECT congregation, strftime(date, '%Y-%m') AS month, classification, CAST(sum(total) AS DOUBLE) AS total
FROM ledger GROUP BY ALL
