-- with: income_forecast, expense_forecast, current_balance, one_off_schedule, income_expense_projection
WITH items AS (
    SELECT strftime(last_day(DATE '2025-01-15'), '%Y-%m') AS month, (SELECT balance FROM current_balance) AS amount
    UNION ALL
    SELECT month, income - expenses FROM income_expense_projection
    UNION ALL
    SELECT strftime(date, '%Y-%m'), amount FROM one_off_schedule
)
SELECT month, sum(amount) AS total,
       sum(sum(amount)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM items GROUP BY month
