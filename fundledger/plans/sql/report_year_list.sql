SELECT DISTINCT CAST(CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
                          THEN year(date) ELSE year(date) + 1 END AS INTEGER) AS annual_report_year
FROM ledger
