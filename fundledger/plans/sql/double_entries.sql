WITH entries AS (
    SELECT bank_transaction_id AS id, name, account_code, sub_total, CAST(date AS DATE) AS day
    FROM ledger WHERE name IS NOT NULL AND sub_total <> 0
)
SELECT a.id AS first_id, b.id AS second_id, name, account_code, sub_total, a.day AS first_date, b.day AS second_date,
       CAST(b.day - a.day AS INTEGER) AS days_apart
FROM entries a JOIN entries b USING (name, account_code, sub_total)
WHERE b.day - a.day BETWEEN 0 AND 3 AND (b.day > a.day OR a.id < b.id)
