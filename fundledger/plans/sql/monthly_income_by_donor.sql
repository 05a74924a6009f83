SELECT name, congregation, strftime(date, '%Y-%m') AS month,
       CAST(sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS DOUBLE) AS total
FROM ledger
WHERE congregation IN ('Riverside') AND account_code BETWEEN 100 AND 259 AND name IS NOT NULL
GROUP BY ALL
