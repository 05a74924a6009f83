WITH expired AS (
    SELECT contact.name AS expired_name
    FROM bank_txns
    WHERE contact.name IS NOT NULL
    GROUP BY ALL
    HAVING max(CASE WHEN regexp_full_match(date_string, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                    THEN try_strptime(date_string, '%Y-%m-%dT%H:%M:%S') END) < TIMESTAMP '2018-04-06'
)
SELECT page, bank_transaction_id, type, status,
       CASE WHEN expired_name IS NULL THEN contact
            ELSE {'contact_id': NULL::VARCHAR, 'name': 'Former contact'} END AS contact,
       date_string, sub_total, total, bank_account,
       CASE WHEN expired_name IS NULL THEN line_items
            ELSE list_transform(line_items, lambda line: {
                'account_code': line.account_code, 'description': NULL::VARCHAR,
                'line_amount': line.line_amount, 'tracking': line.tracking}) END AS line_items,
       updated_utc
FROM bank_txns LEFT JOIN expired ON contact.name = expired_name
