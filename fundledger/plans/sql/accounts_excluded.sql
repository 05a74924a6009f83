SELECT DISTINCT account_code, account_name, congregation FROM scope_all WHERE congregation IS NULL
