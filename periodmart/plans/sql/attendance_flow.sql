SELECT period_date, "Org", current_parent_org, "Source", "Target", CAST("Value" AS BIGINT) AS "Value"
FROM attendance_edges
