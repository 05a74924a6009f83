SELECT bank_transaction_id, date, year, quarter, tax_year, academic_year,
       CAST(year AS VARCHAR) || CASE WHEN month(date) < 7 THEN 'H1' ELSE 'H2' END AS half,
       strftime(date, '%Y-%m') AS month,
       CAST(CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
                 THEN year(date) ELSE year(date) + 1 END AS INTEGER) AS annual_report_year
FROM ledger
