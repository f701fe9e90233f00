SELECT period_date, CAST(count(*) AS BIGINT) AS row_count FROM dataset GROUP BY period_date
