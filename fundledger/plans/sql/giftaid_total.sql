SELECT CAST(coalesce(sum(CAST(sub_total * 0.25 AS DECIMAL(22,4))), 0) AS DOUBLE) AS claimable
FROM ledger
WHERE account_code < 125 AND name IS NOT NULL
  AND date >= (SELECT CAST(CAST(min(date) AS DATE) AS TIMESTAMP) FROM ledger)
  AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
