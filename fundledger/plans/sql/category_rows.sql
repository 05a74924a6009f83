WITH dim AS (SELECT DISTINCT account_code, category1, category2 FROM expense_categories)
SELECT bank_transaction_id, date, time_group, congregation, name, s.account_code, account_name,
       classification, dim.category2 AS category, amount AS total
FROM scope s JOIN dim ON s.account_code = dim.account_code
WHERE s.account_code > 300 AND dim.category1 = 'Celebrations'
