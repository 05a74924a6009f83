SELECT tax_year, name, CAST(count(*) FILTER (WHERE sub_total <> 0) AS BIGINT) AS num_donations,
       CAST(sum(sub_total) AS DOUBLE) AS sub_total,
       CAST(sum(CAST(sub_total * 0.25 AS DECIMAL(22,4))) AS DOUBLE) AS giftaid_total,
       CAST(sum(CAST(sub_total * 1.25 AS DECIMAL(22,4))) AS DOUBLE) AS overall, max(date) AS max_date
FROM ledger WHERE account_code < 125 AND name IS NOT NULL
GROUP BY tax_year, name HAVING sum(CAST(sub_total * 0.25 AS DECIMAL(22,4))) > 0
