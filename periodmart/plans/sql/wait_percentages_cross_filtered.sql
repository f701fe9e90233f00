picked AS (
    SELECT period_date FROM monthly ORDER BY ae_admissions DESC NULLS LAST, period_date LIMIT 3
)
SELECT period_date,
       100.0 * sum(admissions_waited_4_12hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_admitted_in_4_12_hrs,
       100.0 * sum(admissions_waited_12plus_hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_admitted_after_12_hrs
FROM dataset WHERE period_date IN (SELECT period_date FROM picked)
GROUP BY period_date
