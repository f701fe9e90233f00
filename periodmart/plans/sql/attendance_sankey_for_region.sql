SELECT "Source", "Target", CAST(sum("Value") AS BIGINT) AS sum_value
FROM attendance_edges
WHERE current_parent_org IN ('HEALTH REGION CAPITAL', 'No current assignment')
GROUP BY ALL ORDER BY "Source", "Target"
