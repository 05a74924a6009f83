WITH funded AS (
    SELECT l.tax_year, l.classification, l.total,
           list_filter(p.line.tracking, lambda t: t.name = 'Fund')[1].option AS fund
    FROM ledger l JOIN passing p USING (bank_transaction_id)
),
grid AS (
    SELECT fund, unnest(range(min(tax_year), (SELECT max(tax_year) FROM ledger) + 1)) AS tax_year
    FROM funded WHERE fund IS NOT NULL GROUP BY fund
),
yearly AS (
    SELECT g.fund, g.tax_year, coalesce(sum(total) FILTER (WHERE classification = 'Income'), 0) AS income,
           coalesce(sum(total) FILTER (WHERE classification = 'Expenses'), 0) AS expenses
    FROM grid g LEFT JOIN funded f ON g.fund = f.fund AND g.tax_year = f.tax_year GROUP BY ALL
)
SELECT fund, CAST(tax_year AS INTEGER) AS tax_year, CAST(income AS DOUBLE) AS income, CAST(expenses AS DOUBLE) AS expenses,
       CAST(sum(income - expenses) OVER (PARTITION BY fund ORDER BY tax_year) AS DOUBLE) AS balance
FROM yearly
