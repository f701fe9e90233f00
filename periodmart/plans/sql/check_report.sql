report AS (
    SELECT 'not_null_period' AS check_name, CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS failures FROM parsed
    UNION ALL
    SELECT 'not_null_org_code', CAST(count(*) FILTER (WHERE org_code IS NULL) AS BIGINT) FROM parsed
    UNION ALL
    SELECT 'not_null_period_date', CAST(count(*) FILTER (WHERE period_date IS NULL) AS BIGINT) FROM parsed
    UNION ALL
    SELECT 'unique_period_org_code', CAST(count(*) AS BIGINT)
    FROM (SELECT period, org_code FROM stg GROUP BY ALL HAVING count(*) > 1)
)
SELECT check_name, failures, failures = 0 AS passed FROM report
