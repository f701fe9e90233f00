counts AS (
    SELECT domain, 'period' AS column_name, count(period) AS value_count,
           count(*) FILTER (WHERE period IS NOT NULL AND NOT regexp_full_match(period, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'org_code' AS column_name, count(org_code) AS value_count,
           count(*) FILTER (WHERE org_code IS NOT NULL AND NOT regexp_full_match(org_code, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'parent_org' AS column_name, count(parent_org) AS value_count,
           count(*) FILTER (WHERE parent_org IS NOT NULL AND NOT regexp_full_match(parent_org, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'org_name' AS column_name, count(org_name) AS value_count,
           count(*) FILTER (WHERE org_name IS NOT NULL AND NOT regexp_full_match(org_name, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_type_1' AS column_name, count(a_e_attendances_type_1) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_type_1 IS NOT NULL AND NOT regexp_full_match(a_e_attendances_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_type_2' AS column_name, count(a_e_attendances_type_2) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_type_2 IS NOT NULL AND NOT regexp_full_match(a_e_attendances_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_other_a_e_department' AS column_name, count(a_e_attendances_other_a_e_department) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_other_a_e_department IS NOT NULL AND NOT regexp_full_match(a_e_attendances_other_a_e_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_booked_appointments_type_1' AS column_name, count(a_e_attendances_booked_appointments_type_1) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_booked_appointments_type_1 IS NOT NULL AND NOT regexp_full_match(a_e_attendances_booked_appointments_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_booked_appointments_type_2' AS column_name, count(a_e_attendances_booked_appointments_type_2) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_booked_appointments_type_2 IS NOT NULL AND NOT regexp_full_match(a_e_attendances_booked_appointments_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'a_e_attendances_booked_appointments_other_department' AS column_name, count(a_e_attendances_booked_appointments_other_department) AS value_count,
           count(*) FILTER (WHERE a_e_attendances_booked_appointments_other_department IS NOT NULL AND NOT regexp_full_match(a_e_attendances_booked_appointments_other_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_type_1' AS column_name, count(attendances_over_4hrs_type_1) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_type_1 IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_type_2' AS column_name, count(attendances_over_4hrs_type_2) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_type_2 IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_other_department' AS column_name, count(attendances_over_4hrs_other_department) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_other_department IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_other_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_booked_appointments_type_1' AS column_name, count(attendances_over_4hrs_booked_appointments_type_1) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_booked_appointments_type_1 IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_booked_appointments_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_booked_appointments_type_2' AS column_name, count(attendances_over_4hrs_booked_appointments_type_2) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_booked_appointments_type_2 IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_booked_appointments_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'attendances_over_4hrs_booked_appointments_other_department' AS column_name, count(attendances_over_4hrs_booked_appointments_other_department) AS value_count,
           count(*) FILTER (WHERE attendances_over_4hrs_booked_appointments_other_department IS NOT NULL AND NOT regexp_full_match(attendances_over_4hrs_booked_appointments_other_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'patients_who_have_waited_4_12_hs_from_dta_to_admission' AS column_name, count(patients_who_have_waited_4_12_hs_from_dta_to_admission) AS value_count,
           count(*) FILTER (WHERE patients_who_have_waited_4_12_hs_from_dta_to_admission IS NOT NULL AND NOT regexp_full_match(patients_who_have_waited_4_12_hs_from_dta_to_admission, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'patients_who_have_waited_12_hrs_from_dta_to_admission' AS column_name, count(patients_who_have_waited_12_hrs_from_dta_to_admission) AS value_count,
           count(*) FILTER (WHERE patients_who_have_waited_12_hrs_from_dta_to_admission IS NOT NULL AND NOT regexp_full_match(patients_who_have_waited_12_hrs_from_dta_to_admission, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'emergency_admissions_via_a_e_type_1' AS column_name, count(emergency_admissions_via_a_e_type_1) AS value_count,
           count(*) FILTER (WHERE emergency_admissions_via_a_e_type_1 IS NOT NULL AND NOT regexp_full_match(emergency_admissions_via_a_e_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'emergency_admissions_via_a_e_type_2' AS column_name, count(emergency_admissions_via_a_e_type_2) AS value_count,
           count(*) FILTER (WHERE emergency_admissions_via_a_e_type_2 IS NOT NULL AND NOT regexp_full_match(emergency_admissions_via_a_e_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'emergency_admissions_via_a_e_other_a_e_department' AS column_name, count(emergency_admissions_via_a_e_other_a_e_department) AS value_count,
           count(*) FILTER (WHERE emergency_admissions_via_a_e_other_a_e_department IS NOT NULL AND NOT regexp_full_match(emergency_admissions_via_a_e_other_a_e_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'other_emergency_admissions' AS column_name, count(other_emergency_admissions) AS value_count,
           count(*) FILTER (WHERE other_emergency_admissions IS NOT NULL AND NOT regexp_full_match(other_emergency_admissions, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_a_e_attendances_type_1' AS column_name, count(number_of_a_e_attendances_type_1) AS value_count,
           count(*) FILTER (WHERE number_of_a_e_attendances_type_1 IS NOT NULL AND NOT regexp_full_match(number_of_a_e_attendances_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_a_e_attendances_type_2' AS column_name, count(number_of_a_e_attendances_type_2) AS value_count,
           count(*) FILTER (WHERE number_of_a_e_attendances_type_2 IS NOT NULL AND NOT regexp_full_match(number_of_a_e_attendances_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_a_e_attendances_other_a_e_department' AS column_name, count(number_of_a_e_attendances_other_a_e_department) AS value_count,
           count(*) FILTER (WHERE number_of_a_e_attendances_other_a_e_department IS NOT NULL AND NOT regexp_full_match(number_of_a_e_attendances_other_a_e_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_attendances_over_4hrs_type_1' AS column_name, count(number_of_attendances_over_4hrs_type_1) AS value_count,
           count(*) FILTER (WHERE number_of_attendances_over_4hrs_type_1 IS NOT NULL AND NOT regexp_full_match(number_of_attendances_over_4hrs_type_1, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_attendances_over_4hrs_type_2' AS column_name, count(number_of_attendances_over_4hrs_type_2) AS value_count,
           count(*) FILTER (WHERE number_of_attendances_over_4hrs_type_2 IS NOT NULL AND NOT regexp_full_match(number_of_attendances_over_4hrs_type_2, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'number_of_attendances_over_4hrs_other_a_e_department' AS column_name, count(number_of_attendances_over_4hrs_other_a_e_department) AS value_count,
           count(*) FILTER (WHERE number_of_attendances_over_4hrs_other_a_e_department IS NOT NULL AND NOT regexp_full_match(number_of_attendances_over_4hrs_other_a_e_department, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
    UNION ALL
    SELECT domain, 'data_quality_note' AS column_name, count(data_quality_note) AS value_count,
           count(*) FILTER (WHERE data_quality_note IS NOT NULL AND NOT regexp_full_match(data_quality_note, '-?[0-9]+')) AS bad_count
    FROM loaded GROUP BY domain
),
header_fields AS (
    SELECT domain, unnest(header) AS h, unnest(generate_series(1, len(header))) AS pos FROM files_h
),
present AS (
    SELECT DISTINCT domain, header_name, regexp_replace(regexp_replace(lower(header_name), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS column_name
    FROM (SELECT domain, CASE WHEN pos = 1 THEN regexp_replace(h, '^' || chr(65279), '') ELSE h END AS header_name
          FROM header_fields)
)
SELECT p.domain, p.header_name AS column_name, CAST(coalesce(c.value_count, 0) AS BIGINT) AS value_count,
       CAST(coalesce(c.bad_count, 0) AS BIGINT) AS bad_count,
       CASE WHEN coalesce(c.value_count, 0) > 0 AND coalesce(c.bad_count, 0) = 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM present p LEFT JOIN counts c ON c.domain = p.domain AND c.column_name = p.column_name
