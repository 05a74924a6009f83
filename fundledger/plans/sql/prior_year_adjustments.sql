-- known earlier_ledger: updated_utc <= TIMESTAMP '2024-06-30 00:00:00'
WITH sides AS (
    SELECT *, 'now' AS side FROM ledger UNION ALL SELECT *, 'then' FROM earlier_ledger
), sums AS (
    SELECT CAST(CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
                     THEN year(date) ELSE year(date) + 1 END AS INTEGER) AS report_year,
           account_code, account_name, classification,
           coalesce(sum(total) FILTER (WHERE side = 'then'), 0) AS reported,
           coalesce(sum(total) FILTER (WHERE side = 'now'), 0) AS current
    FROM sides WHERE date <= TIMESTAMP '2024-06-30 00:00:00'
    GROUP BY ALL
)
SELECT report_year, account_code, account_name, classification, CAST(reported AS DOUBLE) AS reported,
       CAST(current AS DOUBLE) AS current, CAST(current - reported AS DOUBLE) AS adjustment
FROM sums WHERE reported <> current
