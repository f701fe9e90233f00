per_org AS (
    SELECT org_code, period_date, sum(attendances) AS attendances, sum(attendances_over_4hrs) AS over_4hrs
    FROM att GROUP BY ALL
)
SELECT d.current_parent_org, p.period_date, CAST(sum(p.attendances) AS BIGINT) AS attendances,
       CAST(sum(p.over_4hrs) AS BIGINT) AS over_4hrs,
       100.0 * (sum(p.attendances) - sum(p.over_4hrs)) / nullif(sum(p.attendances), 0) AS pct_within_4hrs
FROM per_org p JOIN dim d ON d.org_code = p.org_code
GROUP BY ALL
