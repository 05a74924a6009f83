SELECT bank_transaction_id,
       CAST(count(*) AS BIGINT) AS landed_rows,
       CAST(count(DISTINCT updated_utc) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT updated_utc) AS BIGINT) AS copies,
       min(updated_utc) AS first_updated,
       max(updated_utc) AS last_updated,
       arg_max_null(status, updated_utc) AS current_status
FROM bank_txns
GROUP BY bank_transaction_id
HAVING count(*) > 1
