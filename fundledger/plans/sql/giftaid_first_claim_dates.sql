SELECT tax_year, name, min(date) FILTER (WHERE sub_total > 0) AS first_claim_date,
       count(*) FILTER (WHERE sub_total > 0 AND sub_total <= 30) AS small_gifts,
       CAST(coalesce(sum(sub_total) FILTER (WHERE sub_total > 0 AND sub_total <= 30), 0) AS DOUBLE) AS small_total,
       count(*) FILTER (WHERE sub_total > 30) AS large_gifts,
       CAST(coalesce(sum(sub_total) FILTER (WHERE sub_total > 30), 0) AS DOUBLE) AS large_total
FROM ledger WHERE account_code < 125 AND name IS NOT NULL
GROUP BY tax_year, name HAVING sum(sub_total) > 0
ORDER BY tax_year, first_claim_date, name
