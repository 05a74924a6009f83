WITH per_name AS (
    SELECT name,
           lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS normal,
           CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts,
           CAST(count(*) AS BIGINT) AS ledger_rows
    FROM ledger WHERE name IS NOT NULL GROUP BY name
)
SELECT normal, name, contacts, ledger_rows
FROM per_name
WHERE normal IN (SELECT normal FROM per_name GROUP BY normal HAVING count(*) >= 2)
