WITH lines AS (
    SELECT v.bank_transaction_id, CAST(u.i - 1 AS INTEGER) AS line_no, v.line_items[u.i] AS line
    FROM current_versions v
    JOIN ledger l ON l.bank_transaction_id = v.bank_transaction_id,
    LATERAL (SELECT unnest(range(1, len(v.line_items) + 1)) AS i) u
)
SELECT bank_transaction_id, line_no, line.account_code AS account_code, c.name AS account_name,
       line.description AS description, line.line_amount AS line_amount,
       list_filter(line.tracking[1:3], lambda t: t.name = 'Congregation')[1].option AS congregation
FROM lines LEFT JOIN chart c ON lines.line.account_code = c.code
