-- with: line_item_ledger
WITH periods AS (
    SELECT bank_transaction_id, sub_total,
           CAST(CASE WHEN month(date) > 4 OR (month(date) = 4 AND day(date) > 5)
                     THEN year(date) ELSE year(date) + 1 END AS INTEGER) AS report_year
    FROM ledger
), sums AS (
    SELECT report_year, account_code, account_name,
           coalesce(sum(sub_total) FILTER (WHERE line_no = 0), 0) AS booked, coalesce(sum(line_amount), 0) AS by_line
    FROM line_item_ledger JOIN periods USING (bank_transaction_id)
    GROUP BY ALL
)
SELECT report_year, account_code, account_name, CAST(booked AS DOUBLE) AS booked, CAST(by_line AS DOUBLE) AS by_line,
       CAST(by_line - booked AS DOUBLE) AS difference
FROM sums
