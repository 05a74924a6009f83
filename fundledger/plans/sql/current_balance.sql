SELECT CAST(coalesce(sum(directional_total), 0) AS DOUBLE) AS balance
FROM ledger WHERE congregation IN ('Riverside')
