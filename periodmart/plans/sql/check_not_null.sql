SELECT 'period' AS column_name, CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS null_count FROM parsed
UNION ALL
SELECT 'org_code', CAST(count(*) FILTER (WHERE org_code IS NULL) AS BIGINT) FROM parsed
UNION ALL
SELECT 'period_date', CAST(count(*) FILTER (WHERE period_date IS NULL) AS BIGINT) FROM parsed
