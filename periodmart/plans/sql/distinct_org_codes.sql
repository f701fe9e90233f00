SELECT org_code, min(period_date) AS first_period_date, max(period_date) AS last_period_date,
       CAST(count(*) AS BIGINT) AS rows
FROM stg GROUP BY org_code
