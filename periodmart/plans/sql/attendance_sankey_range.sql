SELECT "Source", "Target", CAST(sum("Value") AS BIGINT) AS sum_value
FROM attendance_edges WHERE period_date >= DATE '2026-04-01' AND period_date < DATE '2027-04-01'
GROUP BY ALL ORDER BY "Source", "Target"
