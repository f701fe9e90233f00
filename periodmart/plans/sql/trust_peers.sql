orgs AS (
    SELECT org_code, sum(coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0)) AS a,
           sum(coalesce(attendances_over_4hrs_type_1, 0) + coalesce(attendances_over_4hrs_type_2, 0) + coalesce(attendances_over_4hrs_other, 0) + coalesce(attendances_over_4hrs_booked_type_1, 0) + coalesce(attendances_over_4hrs_booked_type_2, 0) + coalesce(attendances_over_4hrs_booked_other, 0)) AS o,
           sum(coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_booked_type_1, 0)) AS t1, sum(coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_booked_type_2, 0)) AS t2,
           sum(coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0)) AS b,
           sum(coalesce(emergency_admissions_type_1, 0) + coalesce(emergency_admissions_type_2, 0) + coalesce(emergency_admissions_other, 0)) AS e
    FROM resolved WHERE period_date > (SELECT max(period_date) FROM resolved) - INTERVAL 12 MONTH
    GROUP BY org_code HAVING a > 0
),
features AS (
    SELECT org_code, i, [ln(a), t1 / a, t2 / a, b / a, e / a][i] AS f, 100.0 * (a - o) / a AS pct
    FROM orgs CROSS JOIN range(1, 6) r(i)
),
scaled AS (
    SELECT org_code, i, f / s AS x
    FROM features JOIN (SELECT i, stddev_pop(f) AS s FROM features GROUP BY i HAVING min(f) < max(f)) USING (i)
),
pairs AS (
    SELECT p.org_code, q.org_code AS peer_code, sqrt(sum((p.x - q.x) ** 2)) AS distance
    FROM scaled p JOIN scaled q ON q.i = p.i AND q.org_code <> p.org_code GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY org_code ORDER BY distance, peer_code) AS INTEGER) AS peer_rank FROM pairs
)
SELECT r.org_code, r.peer_rank, r.peer_code, r.distance, p.pct AS pct_within_4hrs, q.pct AS peer_pct_within_4hrs
FROM ranked r JOIN features p ON p.org_code = r.org_code AND p.i = 1 JOIN features q ON q.org_code = r.peer_code AND q.i = 1
WHERE r.peer_rank <= 10
