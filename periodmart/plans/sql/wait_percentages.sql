SELECT period_date,
       100.0 * sum(admissions_waited_4_12hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_admitted_in_4_12_hrs,
       100.0 * sum(admissions_waited_12plus_hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_admitted_after_12_hrs
FROM dataset GROUP BY period_date
