WITH rows AS (
    SELECT *, CAST(sub_total * 0.25 AS DECIMAL(22,4)) AS giftaid_amount,
           CAST(sub_total * 1.25 AS DECIMAL(22,4)) AS overall
    FROM ledger
    WHERE account_code < 125
      AND date >= (SELECT CAST(CAST(min(date) AS DATE) AS TIMESTAMP) FROM ledger)
      AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
), top AS (
    SELECT name FROM rows WHERE name IS NOT NULL GROUP BY name HAVING sum(giftaid_amount) > 0
    ORDER BY sum(giftaid_amount) DESC, name LIMIT 1
)
SELECT bank_transaction_id, date, sub_total, name, giftaid_amount, overall, account_code,
       CAST(1.25 AS DECIMAL(3,2)) AS giftaid_multiplier
FROM rows WHERE name = (SELECT name FROM top)
