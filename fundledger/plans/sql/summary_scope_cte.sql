-- Summary scope with the page's defaults: calendar-year buckets, 2022-01-01 to the
-- day of the latest ledger date, Gift Aid basis, weekend-away codes out, every
-- non-null congregation.
scope_all AS (
    SELECT *,
           CAST(year AS VARCHAR) AS time_group,
           CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4)) AS amount
    FROM ledger
    WHERE date >= TIMESTAMP '2022-01-01 00:00:00'
      AND date <= (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM ledger)
      AND account_code NOT IN (263, 4105)
),
scope AS (
    SELECT * FROM scope_all WHERE congregation IS NOT NULL
)
