performance AS (
    SELECT org_code, period_date, CAST(sum(attendances) AS HUGEINT) AS a, CAST(sum(attendances_over_4hrs) AS HUGEINT) AS o,
           100.0 * (sum(attendances) - sum(attendances_over_4hrs)) / nullif(sum(attendances), 0) AS pct
    FROM att GROUP BY ALL
),
now_rows AS (
    SELECT p.*, d.current_parent_org, coalesce(d.current_org_name, '') || '[' || p.org_code || ']' AS "Org"
    FROM performance p JOIN dim d ON d.org_code = p.org_code
    WHERE p.period_date = (SELECT max(period_date) FROM performance)
),
ranks AS (
    SELECT c.org_code, CAST(1 + count(x.org_code) AS INTEGER) AS region_rank
    FROM now_rows c LEFT JOIN now_rows x ON x.current_parent_org = c.current_parent_org AND x.pct IS NOT NULL
                                        AND (x.a - x.o) * c.a > (c.a - c.o) * x.a
    WHERE c.pct IS NOT NULL GROUP BY c.org_code
)
SELECT c.org_code, c.period_date, c."Org", c.current_parent_org, c.pct AS pct_within_4hrs, b.pct AS pct_year_before,
       c.pct - b.pct AS change_points, r.region_rank
FROM now_rows c
LEFT JOIN ranks r ON r.org_code = c.org_code
LEFT JOIN performance b ON b.org_code = c.org_code AND b.period_date = CAST(c.period_date - INTERVAL 12 MONTH AS DATE)
