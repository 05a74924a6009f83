WITH rows AS (
    SELECT *, CAST(sub_total * 0.25 AS DECIMAL(22,4)) AS giftaid_amount,
           CAST(sub_total * 1.25 AS DECIMAL(22,4)) AS overall
    FROM ledger
    WHERE account_code < 125
      AND date >= (SELECT CAST(CAST(min(date) AS DATE) AS TIMESTAMP) FROM ledger)
      AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
)
SELECT name, CAST(count(*) FILTER (WHERE sub_total <> 0) AS BIGINT) AS num_donations,
       CAST(sum(sub_total) AS DOUBLE) AS sub_total, CAST(sum(giftaid_amount) AS DOUBLE) AS giftaid_total,
       CAST(sum(overall) AS DOUBLE) AS overall, max(date) AS max_date
FROM rows WHERE name IS NOT NULL
GROUP BY name HAVING sum(giftaid_amount) > 0
ORDER BY sum(giftaid_amount) DESC, name
