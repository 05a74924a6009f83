SELECT code, account_code, name, type, description FROM chart
