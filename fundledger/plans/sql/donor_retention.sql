WITH gave AS (
    SELECT name, tax_year, sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS given
    FROM ledger
    WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL
    GROUP BY ALL HAVING given > 0
),
years AS (SELECT unnest(range(min(tax_year), max(tax_year) + 1)) AS tax_year FROM gave),
firsts AS (SELECT name, min(tax_year) AS first_year FROM gave GROUP BY name),
pairs AS (
    SELECT y.tax_year, f.first_year, now.given AS now_given, before.given AS before_given
    FROM years y CROSS JOIN firsts f
    LEFT JOIN gave now ON now.name = f.name AND now.tax_year = y.tax_year
    LEFT JOIN gave before ON before.name = f.name AND before.tax_year = y.tax_year - 1
    WHERE now.given IS NOT NULL OR before.given IS NOT NULL
)
SELECT CAST(tax_year AS INTEGER) AS tax_year,
       CASE WHEN now_given IS NULL THEN 'lapsed' WHEN before_given IS NOT NULL THEN 'retained'
            WHEN first_year = tax_year THEN 'new' ELSE 'returned' END AS status,
       count(*) AS donors, CAST(coalesce(sum(now_given), 0) AS DOUBLE) AS total,
       CAST(coalesce(sum(before_given), 0) AS DOUBLE) AS previous_total
FROM pairs GROUP BY ALL
