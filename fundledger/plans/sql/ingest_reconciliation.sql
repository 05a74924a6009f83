WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bank_transaction_id, updated_utc) AS copy_no,
           max(updated_utc) OVER (PARTITION BY bank_transaction_id) AS latest
    FROM bank_txns
)
SELECT CASE WHEN n.copy_no > 1 THEN 'copy'
            WHEN n.updated_utc < n.latest THEN 'superseded'
            WHEN n.status = 'DELETED' THEN 'deleted'
            WHEN n.contact IS NULL THEN 'no_contact'
            WHEN q.reason IS NOT NULL THEN q.reason
            WHEN l.bank_transaction_id IS NULL THEN 'excluded_code'
            ELSE 'ledger' END AS outcome,
       count(*) AS landed_rows, CAST(sum(n.sub_total) AS DOUBLE) AS sub_total
FROM numbered n
LEFT JOIN quarantine q USING (bank_transaction_id)
LEFT JOIN ledger l USING (bank_transaction_id)
GROUP BY outcome
