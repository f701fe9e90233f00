SELECT "Source", "Target", CAST(sum("Value") AS BIGINT) AS sum_value
FROM attendance_edges GROUP BY ALL ORDER BY "Source", "Target" LIMIT 1000
