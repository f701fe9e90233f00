named AS (
    SELECT org_code, period_date, min(parent_org) AS parent_org, min(org_name) AS org_name FROM stg GROUP BY ALL
),
filled AS (
    SELECT org_code, period_date, last_value(parent_org IGNORE NULLS) OVER w AS parent_org,
           last_value(org_name IGNORE NULLS) OVER w AS org_name
    FROM named
    WINDOW w AS (PARTITION BY org_code ORDER BY period_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
marked AS (
    SELECT *, row_number() OVER w AS n, lag(parent_org) OVER w AS parent_before, lag(org_name) OVER w AS name_before
    FROM filled WINDOW w AS (PARTITION BY org_code ORDER BY period_date)
)
SELECT org_code, period_date AS valid_from,
       lead(period_date) OVER (PARTITION BY org_code ORDER BY period_date) AS valid_to, parent_org, org_name
FROM marked
WHERE n = 1 OR parent_before IS DISTINCT FROM parent_org OR name_before IS DISTINCT FROM org_name
