WITH r AS (
    SELECT *, CAST(CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
                        THEN year(date) ELSE year(date) + 1 END AS INTEGER) AS report_year
    FROM ledger
), kept AS (
    SELECT * FROM r WHERE classification_sign = -1 AND report_year IN (2023, 2024)
), accounts AS (SELECT DISTINCT account_code, account_name FROM kept),
years AS (SELECT DISTINCT report_year FROM kept),
cells AS (
    SELECT a.account_code, a.account_name, y.report_year,
           coalesce((SELECT sum(k.total) FROM kept k
                     WHERE k.account_code = a.account_code AND k.account_name = a.account_name
                       AND k.report_year = y.report_year), 0) AS exact
    FROM accounts a CROSS JOIN years y
)
SELECT CAST(account_code AS VARCHAR) AS account_code, account_name, report_year, CAST(exact AS DOUBLE) AS total
FROM cells
UNION ALL
SELECT 'Total', '', report_year, CAST(sum(exact) AS DOUBLE) FROM cells GROUP BY report_year
