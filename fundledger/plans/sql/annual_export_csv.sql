-- with: annual_income_table, annual_expense_table
WITH both_tables AS (
    SELECT * FROM annual_income_table UNION ALL SELECT * FROM annual_expense_table
)
SELECT account_name,
       max(total) FILTER (WHERE report_year = 2024) AS "2024",
       max(total) FILTER (WHERE report_year = 2023) AS "2023"
FROM (SELECT 'income' AS t, * FROM annual_income_table UNION ALL SELECT 'expense', * FROM annual_expense_table)
GROUP BY t, account_code, account_name
