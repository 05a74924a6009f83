WITH d AS (
    SELECT time_group, name, sum(amount) AS exact_total
    FROM scope
    WHERE account_code BETWEEN 100 AND 235 AND account_code NOT IN (150, 199) AND name IS NOT NULL
    GROUP BY time_group, name
), r AS (
    SELECT *,
           (rank() OVER (PARTITION BY time_group ORDER BY exact_total DESC)
            + (count(*) OVER (PARTITION BY time_group, exact_total) - 1) / 2.0)
           / count(*) OVER (PARTITION BY time_group) AS pct_rank
    FROM d
)
SELECT time_group, name, CAST(exact_total AS DOUBLE) AS total, CAST(pct_rank AS DOUBLE) AS pct_rank,
       CASE WHEN pct_rank <= 0.2 THEN 'Top20' ELSE 'Other' END AS top_flag
FROM r
