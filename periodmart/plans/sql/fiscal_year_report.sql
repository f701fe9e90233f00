org_rows AS (
    SELECT d.current_parent_org AS region, r.period_date,
           coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0) AS a,
           coalesce(attendances_over_4hrs_type_1, 0) + coalesce(attendances_over_4hrs_type_2, 0) + coalesce(attendances_over_4hrs_other, 0) + coalesce(attendances_over_4hrs_booked_type_1, 0) + coalesce(attendances_over_4hrs_booked_type_2, 0) + coalesce(attendances_over_4hrs_booked_other, 0) AS o,
           coalesce(emergency_admissions_type_1, 0) + coalesce(emergency_admissions_type_2, 0) + coalesce(emergency_admissions_other, 0) AS e, coalesce(patients_waited_12plus_hrs_dta, 0) AS w
    FROM resolved r JOIN dim d ON d.org_code = r.org_code
    JOIN flags f ON f.org_code = r.org_code AND f.has_ae_attendance_data
),
by_month AS (
    SELECT region, period_date, sum(a) AS a, sum(o) AS o, sum(e) AS e, sum(w) AS w
    FROM org_rows GROUP BY GROUPING SETS ((region, period_date), (period_date))
),
compared AS (
    SELECT m.*, b.a AS earlier, CAST(year(m.period_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
           CAST(quarter(m.period_date - INTERVAL 3 MONTH) AS INTEGER) AS q
    FROM by_month m LEFT JOIN by_month b ON b.region IS NOT DISTINCT FROM m.region
        AND b.period_date = CAST(m.period_date - INTERVAL 12 MONTH AS DATE)
)
SELECT fiscal_year, q AS quarter, region AS current_parent_org, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(a) AS BIGINT) AS attendances, CAST(sum(o) AS BIGINT) AS over_4hrs,
       100.0 * (sum(a) - sum(o)) / nullif(sum(a), 0) AS pct_within_4hrs, CAST(sum(e) AS BIGINT) AS emergency_admissions,
       CAST(sum(w) AS BIGINT) AS waited_over_12hrs,
       100.0 * (sum(a) FILTER (WHERE earlier IS NOT NULL) - sum(earlier)) / nullif(sum(earlier), 0) AS attendances_change_pct
FROM compared GROUP BY GROUPING SETS ((fiscal_year, q, region), (fiscal_year, region))
