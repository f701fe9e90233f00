SELECT org_code, period_date, list_sort(list(DISTINCT period)) AS periods, CAST(count(*) AS BIGINT) AS row_count
FROM stg GROUP BY org_code, period_date HAVING count(DISTINCT period) > 1
