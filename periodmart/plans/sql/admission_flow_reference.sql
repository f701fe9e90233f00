pairs AS (
    SELECT t.period_date, t.org_code, t.type, t.attendances,
           CASE t.type WHEN 'Type 1' THEN a.emergency_admissions_type_1 ELSE a.emergency_admissions_type_2 END AS b
    FROM adm_latest a
    JOIN att_latest t ON t.org_code = a.org_code AND t.period_date = a.period_date
),
not_admitted AS (
    SELECT p.period_date, l."Org", l.current_parent_org, p.type AS "Source", 'Not admitted' AS "Target",
           sum(p.attendances) - sum(p.b) AS "Value"
    FROM pairs p JOIN labels l ON l.org_code = p.org_code
    GROUP BY ALL
)
SELECT period_date, "Org", current_parent_org, "Source", "Target", CAST("Value" AS BIGINT) AS "Value"
FROM admission_edges WHERE "Target" <> 'Not admitted'
UNION ALL
SELECT period_date, "Org", current_parent_org, "Source", "Target", CAST("Value" AS BIGINT) FROM not_admitted
