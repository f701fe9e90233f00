picked AS (
    SELECT period_date FROM monthly ORDER BY ae_admissions DESC NULLS LAST, period_date LIMIT 60
)
SELECT "Source", "Target", CAST(sum("Value") AS BIGINT) AS sum_value
FROM admission_edges WHERE period_date IN (SELECT period_date FROM picked)
GROUP BY ALL ORDER BY "Source", "Target"
