-- known earlier_ledger: updated_utc <= TIMESTAMP '2023-12-31 00:00:00'
-- known latest_ledger: updated_utc <= TIMESTAMP '2024-12-31 00:00:00'
SELECT TIMESTAMP '2023-12-31 00:00:00' AS snapshot, count(*) AS ledger_rows,
       CAST(coalesce(sum(directional_total), 0) AS DOUBLE) AS directional_total
FROM earlier_ledger
UNION ALL
SELECT TIMESTAMP '2024-12-31 00:00:00', count(*), CAST(coalesce(sum(directional_total), 0) AS DOUBLE)
FROM latest_ledger
