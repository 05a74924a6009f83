SELECT DISTINCT account_code, category1, category2 FROM expense_categories WHERE account_code IS NOT NULL
