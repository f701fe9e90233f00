held AS (SELECT DISTINCT domain, org_code, period_date FROM stg),
spans AS (SELECT domain, org_code, min(period_date) AS first, max(period_date) AS last FROM held GROUP BY ALL),
missing AS (
    SELECT DISTINCT s.org_code, m.period_date
    FROM spans s JOIN (SELECT DISTINCT domain, period_date FROM held) m
      ON m.domain = s.domain AND m.period_date > s.first AND m.period_date < s.last
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.org_code = s.org_code AND h.period_date = m.period_date)
),
levels AS (
    SELECT org_code, period_date,
           coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0) AS value,
           median(value) OVER w AS usual, count(*) OVER w AS n
    FROM resolved WINDOW w AS (PARTITION BY org_code ORDER BY period_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT org_code, period_date, 'missing' AS problem, 'all' AS measure, CAST(NULL AS BIGINT) AS value,
       CAST(NULL AS DOUBLE) AS expected
FROM missing
UNION ALL
SELECT r.org_code, r.period_date, 'excess', c.measure, CAST(c.value AS BIGINT), CAST(c.expected AS DOUBLE)
FROM resolved r CROSS JOIN LATERAL (VALUES
        ('attendances_over_4hrs_type_1', attendances_over_4hrs_type_1, ae_attendances_type_1),
        ('attendances_over_4hrs_type_2', attendances_over_4hrs_type_2, ae_attendances_type_2),
        ('attendances_over_4hrs_other', attendances_over_4hrs_other, ae_attendances_other),
        ('attendances_over_4hrs_booked_type_1', attendances_over_4hrs_booked_type_1, ae_attendances_booked_type_1),
        ('attendances_over_4hrs_booked_type_2', attendances_over_4hrs_booked_type_2, ae_attendances_booked_type_2),
        ('attendances_over_4hrs_booked_other', attendances_over_4hrs_booked_other, ae_attendances_booked_other),
        ('emergency_admissions_type_1', emergency_admissions_type_1, ae_attendances_type_1 + coalesce(ae_attendances_booked_type_1, 0)),
        ('emergency_admissions_type_2', emergency_admissions_type_2, ae_attendances_type_2 + coalesce(ae_attendances_booked_type_2, 0)),
        ('emergency_admissions_other', emergency_admissions_other, ae_attendances_other + coalesce(ae_attendances_booked_other, 0)),
        ('long_waits', patients_waited_4_12hrs_dta + patients_waited_12plus_hrs_dta, emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other)) c(measure, value, expected)
WHERE c.value > c.expected
UNION ALL
SELECT org_code, period_date, 'outlier', 'attendances', CAST(value AS BIGINT), usual
FROM levels WHERE n = 12 AND (value > 3 * usual OR 3 * value < usual)
