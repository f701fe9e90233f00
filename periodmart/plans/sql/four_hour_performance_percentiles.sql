perf AS (
    SELECT org_code, period_date,
           100.0 * (sum(attendances) - sum(attendances_over_4hrs)) / nullif(sum(attendances), 0) AS pct
    FROM att GROUP BY ALL
),
ranked AS (
    SELECT period_date, pct, row_number() OVER (PARTITION BY period_date ORDER BY pct) AS k,
           count(*) OVER (PARTITION BY period_date) AS n
    FROM perf WHERE pct IS NOT NULL
)
SELECT period_date, CAST(max(n) AS BIGINT) AS orgs,
       max(pct) FILTER (WHERE k = greatest(1, ceil(0.1 * n))) AS p10,
       max(pct) FILTER (WHERE k = greatest(1, ceil(0.5 * n))) AS p50,
       max(pct) FILTER (WHERE k = greatest(1, ceil(0.9 * n))) AS p90
FROM ranked GROUP BY period_date
