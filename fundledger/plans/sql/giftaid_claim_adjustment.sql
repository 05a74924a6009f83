-- known earlier_ledger: updated_utc <= TIMESTAMP '2021-06-30 00:00:00'
WITH sides AS (
    SELECT tax_year, name, CAST(sub_total * 0.25 AS DECIMAL(22,4)) AS amount, date, account_code, 'now' AS side FROM ledger
    UNION ALL
    SELECT tax_year, name, CAST(sub_total * 0.25 AS DECIMAL(22,4)), date, account_code, 'then' FROM earlier_ledger
), claims AS (
    SELECT tax_year, name, greatest(coalesce(sum(amount) FILTER (WHERE side = 'then'), 0), 0) AS claimed,
           greatest(coalesce(sum(amount) FILTER (WHERE side = 'now'), 0), 0) AS claimable
    FROM sides
    WHERE account_code < 125 AND name IS NOT NULL AND date <= TIMESTAMP '2021-06-30 00:00:00'
    GROUP BY tax_year, name
)
SELECT tax_year, name, CAST(claimed AS DOUBLE) AS claimed, CAST(claimable AS DOUBLE) AS claimable,
       CAST(claimable - claimed AS DOUBLE) AS adjustment
FROM claims WHERE claimed <> claimable
