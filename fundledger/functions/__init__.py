"""Column expressions: period keys and ledger rules, all built-in Spark functions."""
