WITH base AS (
    SELECT *, CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4)) AS amount
    FROM ledger
    WHERE date >= TIMESTAMP '2022-01-01 00:00:00'
      AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
      AND account_code NOT IN (263, 4105)
      AND congregation IS NOT NULL
), keyed AS (
    SELECT 'Calendar Year' AS grain, CAST(year AS VARCHAR) AS time_group, classification, amount FROM base
    UNION ALL SELECT 'Tax Year', CAST(tax_year AS VARCHAR), classification, amount FROM base
    UNION ALL SELECT 'Academic Year', CAST(academic_year AS VARCHAR), classification, amount FROM base
    UNION ALL SELECT 'Quarter', quarter, classification, amount FROM base
    UNION ALL SELECT 'Month', strftime(date, '%Y-%m'), classification, amount FROM base
    UNION ALL SELECT 'Half', CAST(year AS VARCHAR) || CASE WHEN month(date) < 7 THEN 'H1' ELSE 'H2' END,
                     classification, amount FROM base
    UNION ALL SELECT 'None', 'All', classification, amount FROM base
)
SELECT grain, time_group, classification, CAST(sum(amount) AS DOUBLE) AS total FROM keyed GROUP BY ALL
