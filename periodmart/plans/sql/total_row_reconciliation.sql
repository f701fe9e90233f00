marked AS (
    SELECT *, coalesce(upper(trim(org_code)) = 'TOTAL', false) AS is_total FROM conformed
),
checked AS (
    SELECT domain, file_name FROM marked GROUP BY ALL HAVING count(*) FILTER (WHERE is_total) = 1
),
present AS (
    SELECT file_id, 'ae_attendances_type_1' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_type_1') OR list_contains(names, 'number_of_a_e_attendances_type_1')
    UNION ALL
    SELECT file_id, 'ae_attendances_type_2' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_type_2') OR list_contains(names, 'number_of_a_e_attendances_type_2')
    UNION ALL
    SELECT file_id, 'ae_attendances_other' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_other_a_e_department') OR list_contains(names, 'number_of_a_e_attendances_other_a_e_department')
    UNION ALL
    SELECT file_id, 'ae_attendances_booked_type_1' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_booked_appointments_type_1')
    UNION ALL
    SELECT file_id, 'ae_attendances_booked_type_2' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_booked_appointments_type_2')
    UNION ALL
    SELECT file_id, 'ae_attendances_booked_other' AS column_name FROM files_h WHERE list_contains(names, 'a_e_attendances_booked_appointments_other_department')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_type_1' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_type_1') OR list_contains(names, 'number_of_attendances_over_4hrs_type_1')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_type_2' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_type_2') OR list_contains(names, 'number_of_attendances_over_4hrs_type_2')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_other' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_other_department') OR list_contains(names, 'number_of_attendances_over_4hrs_other_a_e_department')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_booked_type_1' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_booked_appointments_type_1')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_booked_type_2' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_booked_appointments_type_2')
    UNION ALL
    SELECT file_id, 'attendances_over_4hrs_booked_other' AS column_name FROM files_h WHERE list_contains(names, 'attendances_over_4hrs_booked_appointments_other_department')
    UNION ALL
    SELECT file_id, 'patients_waited_4_12hrs_dta' AS column_name FROM files_h WHERE list_contains(names, 'patients_who_have_waited_4_12_hs_from_dta_to_admission')
    UNION ALL
    SELECT file_id, 'patients_waited_12plus_hrs_dta' AS column_name FROM files_h WHERE list_contains(names, 'patients_who_have_waited_12_hrs_from_dta_to_admission')
    UNION ALL
    SELECT file_id, 'emergency_admissions_type_1' AS column_name FROM files_h WHERE list_contains(names, 'emergency_admissions_via_a_e_type_1')
    UNION ALL
    SELECT file_id, 'emergency_admissions_type_2' AS column_name FROM files_h WHERE list_contains(names, 'emergency_admissions_via_a_e_type_2')
    UNION ALL
    SELECT file_id, 'emergency_admissions_other' AS column_name FROM files_h WHERE list_contains(names, 'emergency_admissions_via_a_e_other_a_e_department')
    UNION ALL
    SELECT file_id, 'other_emergency_admissions' AS column_name FROM files_h WHERE list_contains(names, 'other_emergency_admissions')
),
cells AS (
    SELECT c.domain, c.file_name, 'ae_attendances_type_1' AS column_name,
           max(ae_attendances_type_1) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_type_1, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'ae_attendances_type_2' AS column_name,
           max(ae_attendances_type_2) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_type_2, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'ae_attendances_other' AS column_name,
           max(ae_attendances_other) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_other, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'ae_attendances_booked_type_1' AS column_name,
           max(ae_attendances_booked_type_1) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_booked_type_1, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'ae_attendances_booked_type_2' AS column_name,
           max(ae_attendances_booked_type_2) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_booked_type_2, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'ae_attendances_booked_other' AS column_name,
           max(ae_attendances_booked_other) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(ae_attendances_booked_other, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_type_1' AS column_name,
           max(attendances_over_4hrs_type_1) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_type_1, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_type_2' AS column_name,
           max(attendances_over_4hrs_type_2) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_type_2, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_other' AS column_name,
           max(attendances_over_4hrs_other) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_other, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_booked_type_1' AS column_name,
           max(attendances_over_4hrs_booked_type_1) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_booked_type_1, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_booked_type_2' AS column_name,
           max(attendances_over_4hrs_booked_type_2) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_booked_type_2, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'attendances_over_4hrs_booked_other' AS column_name,
           max(attendances_over_4hrs_booked_other) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(attendances_over_4hrs_booked_other, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'patients_waited_4_12hrs_dta' AS column_name,
           max(patients_waited_4_12hrs_dta) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(patients_waited_4_12hrs_dta, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'patients_waited_12plus_hrs_dta' AS column_name,
           max(patients_waited_12plus_hrs_dta) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(patients_waited_12plus_hrs_dta, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'emergency_admissions_type_1' AS column_name,
           max(emergency_admissions_type_1) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(emergency_admissions_type_1, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'emergency_admissions_type_2' AS column_name,
           max(emergency_admissions_type_2) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(emergency_admissions_type_2, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'emergency_admissions_other' AS column_name,
           max(emergency_admissions_other) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(emergency_admissions_other, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
    UNION ALL
    SELECT c.domain, c.file_name, 'other_emergency_admissions' AS column_name,
           max(other_emergency_admissions) FILTER (WHERE is_total) AS total_value,
           coalesce(sum(coalesce(other_emergency_admissions, 0)) FILTER (WHERE NOT is_total), 0) AS rows_sum
    FROM marked c GROUP BY c.domain, c.file_name
)
SELECT c.domain, c.file_name, c.column_name, CAST(c.total_value AS BIGINT) AS total_value,
       CAST(c.rows_sum AS BIGINT) AS rows_sum, CAST(c.total_value - c.rows_sum AS BIGINT) AS difference
FROM cells c
JOIN checked k ON k.domain = c.domain AND k.file_name = c.file_name
JOIN files_h f ON f.domain = c.domain AND f.file_name = c.file_name
JOIN present p ON p.file_id = f.file_id AND p.column_name = c.column_name
WHERE c.total_value IS NULL OR c.total_value <> c.rows_sum
