SELECT current_parent_org, period_date,
       CAST(sum(total_emergency_admissions) AS BIGINT) AS ae_admissions,
       CAST(sum(admissions_waited_4_12hrs) AS BIGINT) AS ae_admissions_waiting_4_12_hrs,
       CAST(sum(admissions_waited_12plus_hrs) AS BIGINT) AS ae_admissions_waiting_over_12_hrs
FROM dataset GROUP BY ALL
