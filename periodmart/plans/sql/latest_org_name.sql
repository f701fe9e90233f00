SELECT o.org_code, o.d AS name_period_date, min(s.org_name) AS current_org_name
FROM org_last o JOIN stg s ON s.org_code = o.org_code AND s.period_date = o.d
GROUP BY o.org_code, o.d
