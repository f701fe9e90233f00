SELECT org_code, period_date, CAST(sum(attendances) AS BIGINT) AS attendances,
       CAST(sum(attendances_over_4hrs) AS BIGINT) AS over_4hrs,
       100.0 * (sum(attendances) - sum(attendances_over_4hrs)) / nullif(sum(attendances), 0) AS pct_within_4hrs
FROM att GROUP BY ALL
