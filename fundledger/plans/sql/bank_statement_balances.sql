WITH moved AS (
    SELECT bank_account.account_id AS id, bank_account.name AS account,
           CAST(date_trunc('month', CASE WHEN regexp_full_match(date_string, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                                         THEN try_strptime(date_string, '%Y-%m-%dT%H:%M:%S') END) AS DATE) AS month,
           CASE WHEN type LIKE 'RECEIVE%' THEN total ELSE 0 END AS receipt,
           CASE WHEN type LIKE 'SPEND%' THEN total ELSE 0 END AS payment
    FROM current_versions
    WHERE coalesce(status <> 'DELETED', true) AND (type LIKE 'RECEIVE%' OR type LIKE 'SPEND%')
),
months AS (
    SELECT DISTINCT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM moved
),
accounts AS (
    SELECT id, account, min(month) AS first FROM moved WHERE month IS NOT NULL GROUP BY id, account
),
sums AS (
    SELECT a.id, a.account, m.month, coalesce(sum(receipt), 0) AS receipts, coalesce(sum(payment), 0) AS payments
    FROM accounts a JOIN months m ON m.month >= a.first
    LEFT JOIN moved v ON v.month = m.month AND v.id IS NOT DISTINCT FROM a.id AND v.account IS NOT DISTINCT FROM a.account
    GROUP BY ALL
)
SELECT id AS bank_account_id, account AS bank_account_name, strftime(month, '%Y-%m') AS month,
       CAST(sum(receipts - payments) OVER so_far - receipts + payments AS DOUBLE) AS opening,
       CAST(receipts AS DOUBLE) AS receipts, CAST(payments AS DOUBLE) AS payments,
       CAST(sum(receipts - payments) OVER so_far AS DOUBLE) AS closing
FROM sums
WINDOW so_far AS (PARTITION BY id, account ORDER BY month)
