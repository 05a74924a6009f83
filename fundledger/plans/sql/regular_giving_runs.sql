WITH given AS (
    SELECT name, CAST(date_trunc('month', date) AS DATE) AS month, sum(sub_total) AS given
    FROM ledger
    WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199)
      AND account_name LIKE '%Regular%' AND name IS NOT NULL
    GROUP BY ALL HAVING sum(sub_total) > 0
),
starts AS (
    SELECT *, coalesce(date_diff('month', lag(month) OVER (PARTITION BY name ORDER BY month), month) <> 1, true) AS new_run
    FROM given
),
numbered AS (
    SELECT *, sum(CAST(new_run AS INTEGER)) OVER (PARTITION BY name ORDER BY month) AS run FROM starts
),
runs AS (
    SELECT name, run, min(month) AS first, max(month) AS last, count(*) AS months, sum(given) AS given FROM numbered GROUP BY name, run
)
SELECT name, strftime(first, '%Y-%m') AS first_month, strftime(last, '%Y-%m') AS last_month,
       CAST(months AS INTEGER) AS months, CAST(given AS DOUBLE) AS total,
       CAST(coalesce(date_diff('month', last, lead(first) OVER later) - 1,
                     date_diff('month', last, (SELECT CAST(max(date) AS DATE) FROM ledger))) AS INTEGER) AS missed,
       lead(first) OVER later IS NOT NULL AS resumed
FROM runs
WINDOW later AS (PARTITION BY name ORDER BY first)
