-- with: income_forecast, expense_forecast
SELECT 'income' AS kind, name AS label, congregation, monthly_forecast FROM income_forecast
UNION ALL
SELECT 'expense', category, congregation, monthly_forecast FROM expense_forecast
