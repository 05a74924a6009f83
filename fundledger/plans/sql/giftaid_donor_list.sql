SELECT DISTINCT name FROM ledger
WHERE account_code < 125 AND name IS NOT NULL AND sub_total > 0
  AND date >= (SELECT CAST(CAST(min(date) AS DATE) AS TIMESTAMP) FROM ledger)
  AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
