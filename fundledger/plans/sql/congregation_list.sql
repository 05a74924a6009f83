SELECT DISTINCT congregation FROM ledger WHERE congregation IS NOT NULL
