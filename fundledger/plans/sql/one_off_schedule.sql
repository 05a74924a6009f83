SELECT 'income' AS kind, name AS label, CAST(NULL AS VARCHAR) AS congregation, date, CAST(total AS DOUBLE) AS amount
FROM one_off_income
UNION ALL
SELECT 'expense', category, congregation, date, CAST(-total AS DOUBLE) FROM one_off_expense
