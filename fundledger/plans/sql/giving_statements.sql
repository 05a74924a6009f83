SELECT tax_year, name,
       row_number() OVER lines AS line_no,
       bank_transaction_id, date, account_name, sub_total,
       CAST(sum(sub_total) OVER lines AS DOUBLE) AS given_so_far,
       CAST(sum(CASE WHEN account_code < 125 THEN sub_total ELSE 0 END) OVER lines AS DOUBLE) AS eligible_so_far
FROM ledger
WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL AND sub_total <> 0
WINDOW lines AS (PARTITION BY tax_year, name ORDER BY date, bank_transaction_id ROWS UNBOUNDED PRECEDING)
