a AS (
    SELECT org_code, period_date, type, sum(attendances) AS attendances FROM att GROUP BY ALL
),
b AS (
    SELECT org_code, period_date, sum(emergency_admissions_type_1) AS a1, sum(emergency_admissions_type_2) AS a2,
           sum(emergency_admissions_other) AS a3
    FROM adm GROUP BY ALL
)
SELECT a.org_code, a.period_date, a.type, CAST(a.attendances AS BIGINT) AS attendances,
       CAST(CASE a.type WHEN 'Type 1' THEN b.a1 WHEN 'Type 2' THEN b.a2 ELSE b.a3 END AS BIGINT) AS admissions
FROM a JOIN b ON b.org_code = a.org_code AND b.period_date = a.period_date
