report AS (
    SELECT 'not_null_period' AS check_name, CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS failures FROM parsed
    UNION ALL
    SELECT 'not_null_org_code', CAST(count(*) FILTER (WHERE org_code IS NULL) AS BIGINT) FROM parsed
    UNION ALL
    SELECT 'not_null_period_date', CAST(count(*) FILTER (WHERE period_date IS NULL) AS BIGINT) FROM parsed
    UNION ALL
    SELECT 'unique_period_org_code', CAST(count(*) AS BIGINT)
    FROM (SELECT period, org_code FROM stg GROUP BY ALL HAVING count(*) > 1)
),
ok AS (
    SELECT bool_and(failures = 0) AS passed FROM report
)
SELECT check_name AS item, 'check' AS kind, failures AS rows, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM report
UNION ALL
SELECT 'stg_ae_data', 'view', CAST(count(*) AS BIGINT), 'built' FROM stg
UNION ALL
SELECT 'dim_org', 'table', CASE WHEN (SELECT passed FROM ok) THEN (SELECT CAST(count(*) AS BIGINT) FROM dim) END,
       CASE WHEN (SELECT passed FROM ok) THEN 'built' ELSE 'skipped' END
UNION ALL
SELECT 'fact_ae_admissions', 'table', CASE WHEN (SELECT passed FROM ok) THEN (SELECT CAST(count(*) AS BIGINT) FROM adm) END,
       CASE WHEN (SELECT passed FROM ok) THEN 'built' ELSE 'skipped' END
UNION ALL
SELECT 'fact_ae_attendances', 'table', CASE WHEN (SELECT passed FROM ok) THEN (SELECT CAST(count(*) AS BIGINT) FROM att) END,
       CASE WHEN (SELECT passed FROM ok) THEN 'built' ELSE 'skipped' END
