counted AS (
    SELECT org_code, period_date = (SELECT max(period_date) FROM resolved) AS now,
           coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0) AS a,
           coalesce(attendances_over_4hrs_type_1, 0) + coalesce(attendances_over_4hrs_type_2, 0) + coalesce(attendances_over_4hrs_other, 0) + coalesce(attendances_over_4hrs_booked_type_1, 0) + coalesce(attendances_over_4hrs_booked_type_2, 0) + coalesce(attendances_over_4hrs_booked_other, 0) AS b
    FROM resolved
    WHERE period_date IN (SELECT max(period_date) FROM resolved
                          UNION ALL SELECT CAST(max(period_date) - INTERVAL 12 MONTH AS DATE) FROM resolved)
),
shares AS (
    SELECT org_code, now, (a - b) / a AS p, a / sum(a) OVER (PARTITION BY now) AS w FROM counted WHERE a > 0
),
national AS (
    SELECT sum(w * p) FILTER (WHERE NOT now) AS p0, sum(w * p) FILTER (WHERE now) AS p1 FROM shares
),
sides AS (
    SELECT coalesce(y.org_code, x.org_code) AS org_code, x.p AS p0, x.w AS w0, y.p AS p1, y.w AS w1, (n.p0 + n.p1) / 2 AS m
    FROM (SELECT * FROM shares WHERE NOT now) x FULL JOIN (SELECT * FROM shares WHERE now) y ON y.org_code = x.org_code
    CROSS JOIN national n WHERE n.p0 IS NOT NULL AND n.p1 IS NOT NULL
)
SELECT org_code, 100 * p0 AS pct_before, 100 * p1 AS pct_now, coalesce(100 * (p1 - p0) * (w0 + w1) / 2, 0) AS own_points,
       CASE WHEN p0 IS NULL THEN 100 * w1 * (p1 - m) WHEN p1 IS NULL THEN -100 * w0 * (p0 - m)
            ELSE 100 * (w1 - w0) * ((p0 + p1) / 2 - m) END AS mix_points
FROM sides
