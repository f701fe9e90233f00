SELECT period_date, type, booked, CAST(sum(attendances) AS BIGINT) AS attendances,
       CAST(sum(attendances_over_4hrs) AS BIGINT) AS attendances_over_4hrs
FROM att GROUP BY ALL
