SELECT period, org_code, CAST(count(*) AS BIGINT) AS row_count
FROM stg GROUP BY period, org_code HAVING count(*) > 1
