SELECT name, tax_year, CAST(count(*) FILTER (WHERE sub_total <> 0) AS BIGINT) AS gifts,
       CAST(sum(sub_total) AS DOUBLE) AS given,
       CAST(coalesce(sum(sub_total) FILTER (WHERE account_code < 125), 0) AS DOUBLE) AS eligible,
       min(date) AS first_gift, max(date) AS last_gift
FROM ledger
WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL
GROUP BY name, tax_year
