-- with: income_forecast, expense_forecast
SELECT strftime(last_day(last_day(DATE '2025-01-15') + to_months(CAST(i AS INTEGER))), '%Y-%m') AS month,
       (SELECT coalesce(sum(monthly_forecast), 0) FROM income_forecast) AS income,
       (SELECT coalesce(sum(monthly_forecast), 0) FROM expense_forecast) AS expenses
FROM range(1, 13) t(i)
