SELECT bank_account_id, bank_account_name, year, classification,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(total) AS DOUBLE) AS total
FROM ledger GROUP BY ALL
