-- Enriched ledger over the landed tables (DuckDB dialect), as common table expressions.
landed AS (
    SELECT * FROM bank_txns
),
current_versions AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY bank_transaction_id ORDER BY updated_utc DESC) = 1
),
chart AS (
    SELECT code,
           CASE WHEN regexp_full_match(code, '[0-9]+') THEN CAST(code AS INTEGER) END AS account_code,
           name, type, description
    FROM chart_of_accounts
    WHERE code IS NOT NULL AND trim(code) <> ''
),
checked AS (
    SELECT v.*,
           v.line_items[1] AS line,
           CASE WHEN regexp_full_match(v.date_string, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(v.date_string, '%Y-%m-%dT%H:%M:%S') END AS parsed_date,
           c.code AS chart_code,
           c.account_code AS chart_account_code,
           c.name AS chart_name,
           c.description AS chart_description
    FROM current_versions v
    LEFT JOIN chart c ON v.line_items[1].account_code = c.code
    WHERE coalesce(v.status <> 'DELETED', true) AND v.contact IS NOT NULL
),
reasoned AS (
    SELECT *,
           CASE WHEN coalesce(len(line_items), 0) = 0 THEN 'no_line_items'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN chart_code IS NULL THEN 'unknown_account_code'
                WHEN chart_account_code IS NULL THEN 'non_numeric_account_code'
           END AS reason
    FROM checked
),
quarantine AS (
    SELECT bank_transaction_id, reason, page, updated_utc FROM reasoned WHERE reason IS NOT NULL
),
passing AS (
    SELECT *,
           CAST(CASE WHEN chart_account_code = 234 THEN 0
                     WHEN chart_account_code < 125 THEN 1.25
                     ELSE 1 END AS DECIMAL(3,2)) AS multiplier
    FROM reasoned
    WHERE reason IS NULL AND chart_account_code NOT IN (150, 850)
),
ledger AS (
    SELECT bank_transaction_id,
           contact.contact_id AS contact_id,
           contact.name AS name,
           list_filter(line.tracking[1:3], lambda t: t.name = 'Congregation')[1].option AS congregation,
           bank_account.account_id AS bank_account_id,
           bank_account.name AS bank_account_name,
           parsed_date AS date,
           chart_account_code AS account_code,
           chart_name AS account_name,
           chart_description AS account_description,
           CAST(year(parsed_date) AS INTEGER) AS year,
           CAST(year(parsed_date) AS VARCHAR) || 'Q' || CAST(quarter(parsed_date) AS VARCHAR) AS quarter,
           CAST(CASE WHEN month(parsed_date) > 4 OR (month(parsed_date) = 4 AND day(parsed_date) > 5)
                     THEN year(parsed_date) + 1 ELSE year(parsed_date) END AS INTEGER) AS tax_year,
           CAST(CASE WHEN month(parsed_date) > 8 THEN year(parsed_date) + 1 ELSE year(parsed_date) END AS INTEGER)
               AS academic_year,
           multiplier AS giftaid_multiplier,
           sub_total,
           CAST(total * multiplier AS DECIMAL(22,4)) AS total,
           CASE WHEN chart_account_code < 300 THEN 'Income' ELSE 'Expenses' END AS classification,
           CAST(CASE WHEN chart_account_code < 300 THEN 1 ELSE -1 END AS INTEGER) AS classification_sign,
           CAST(total * multiplier * CASE WHEN chart_account_code < 300 THEN 1 ELSE -1 END AS DECIMAL(22,4))
               AS directional_total
    FROM passing
)
