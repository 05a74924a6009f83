WITH h AS (
    SELECT congregation, strftime(date, '%Y-%m') AS month,
           sum(CAST(sub_total * giftaid_multiplier AS DECIMAL(22,4))) AS exact
    FROM ledger
    WHERE congregation IN ('Riverside') AND account_code BETWEEN 100 AND 259 AND name IS NOT NULL
    GROUP BY ALL
), timeline AS (
    SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT month FROM h)
), a AS (
    SELECT congregation, i, sum(exact) AS actual FROM h JOIN timeline USING (month) GROUP BY ALL
), targets AS (
    SELECT DISTINCT a.congregation, t.i, t.month
    FROM a JOIN timeline t ON t.i BETWEEN a.i AND a.i + 12
    WHERE t.i >= 2
), scored AS (
    SELECT t.congregation, t.month,
           CAST(coalesce((SELECT sum(actual) FROM a WHERE a.congregation = t.congregation AND a.i = t.i), 0) AS DOUBLE)
               AS actual,
           CAST(coalesce((SELECT sum(actual) FROM a WHERE a.congregation = t.congregation
                                                      AND a.i BETWEEN t.i - 12 AND t.i - 1), 0) AS DOUBLE)
               / least(t.i - 1, 12) AS forecast
    FROM targets t
)
SELECT congregation, month, actual, forecast, actual - forecast AS error FROM scored
