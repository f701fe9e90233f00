chosen AS (
    SELECT period_date, sum(total_emergency_admissions) AS a, sum(admissions_waited_4_12hrs) AS b,
           sum(admissions_waited_12plus_hrs) AS c
    FROM dataset
    WHERE current_parent_org IN ('HEALTH REGION CAPITAL', 'HEALTH REGION CENTRAL ')
      AND period_date >= DATE '2025-04-01' AND period_date < DATE '2026-12-01'
    GROUP BY period_date
),
clicked AS (SELECT max(period_date) AS d FROM chosen),
flows AS (
    SELECT 'attendance_sankey' AS chart, * FROM attendance_edges UNION ALL SELECT 'admission_sankey', * FROM admission_edges
)
SELECT 'admissions_over_time' AS chart, CAST(period_date AS VARCHAR) AS item, v.series, CAST(v.value AS DOUBLE) AS value
FROM chosen CROSS JOIN LATERAL (VALUES ('ae_admissions', a), ('ae_admissions_waiting_4_12_hrs', b),
                                       ('ae_admissions_waiting_over_12_hrs', c)) v(series, value)
UNION ALL
SELECT 'wait_percentages', CAST(period_date AS VARCHAR), v.series, 100.0 * v.value / nullif(a, 0)
FROM chosen CROSS JOIN LATERAL (VALUES ('pct_admitted_in_4_12_hrs', b), ('pct_admitted_after_12_hrs', c)) v(series, value)
WHERE period_date = (SELECT d FROM clicked)
UNION ALL
SELECT chart, Source, Target, CAST(sum(Value) AS DOUBLE)
FROM flows
WHERE current_parent_org IN ('HEALTH REGION CAPITAL', 'HEALTH REGION CENTRAL ') AND period_date = (SELECT d FROM clicked)
GROUP BY chart, Source, Target
