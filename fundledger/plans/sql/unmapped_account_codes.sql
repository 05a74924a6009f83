SELECT line.account_code AS account_code, reason, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(sub_total) AS DOUBLE) AS sub_total
FROM reasoned
WHERE reason IN ('unknown_account_code', 'non_numeric_account_code')
GROUP BY ALL
