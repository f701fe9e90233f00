header_fields AS (
    SELECT domain, file_name, unnest(header) AS h, unnest(generate_series(1, len(header))) AS pos FROM files_h
),
header_names AS (
    SELECT domain, file_name, min(header_name) AS header_name, regexp_replace(regexp_replace(lower(header_name), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS column_name
    FROM (SELECT domain, file_name,
                 CASE WHEN pos = 1 THEN regexp_replace(h, '^' || chr(65279), '') ELSE h END AS header_name
          FROM header_fields)
    GROUP BY ALL
),
bad AS (
SELECT domain, file_name, row_no, column_name, raw_value
FROM (
    UNPIVOT (SELECT domain, file_name, row_no, a_e_attendances_type_1, a_e_attendances_type_2, a_e_attendances_other_a_e_department, a_e_attendances_booked_appointments_type_1, a_e_attendances_booked_appointments_type_2, a_e_attendances_booked_appointments_other_department, attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other_department, attendances_over_4hrs_booked_appointments_type_1, attendances_over_4hrs_booked_appointments_type_2, attendances_over_4hrs_booked_appointments_other_department, patients_who_have_waited_4_12_hs_from_dta_to_admission, patients_who_have_waited_12_hrs_from_dta_to_admission, emergency_admissions_via_a_e_type_1, emergency_admissions_via_a_e_type_2, emergency_admissions_via_a_e_other_a_e_department, other_emergency_admissions, number_of_a_e_attendances_type_1, number_of_a_e_attendances_type_2, number_of_a_e_attendances_other_a_e_department, number_of_attendances_over_4hrs_type_1, number_of_attendances_over_4hrs_type_2, number_of_attendances_over_4hrs_other_a_e_department
             FROM loaded WHERE org_code IS NOT NULL AND upper(trim(org_code)) <> 'TOTAL')
    ON a_e_attendances_type_1, a_e_attendances_type_2, a_e_attendances_other_a_e_department, a_e_attendances_booked_appointments_type_1, a_e_attendances_booked_appointments_type_2, a_e_attendances_booked_appointments_other_department, attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other_department, attendances_over_4hrs_booked_appointments_type_1, attendances_over_4hrs_booked_appointments_type_2, attendances_over_4hrs_booked_appointments_other_department, patients_who_have_waited_4_12_hs_from_dta_to_admission, patients_who_have_waited_12_hrs_from_dta_to_admission, emergency_admissions_via_a_e_type_1, emergency_admissions_via_a_e_type_2, emergency_admissions_via_a_e_other_a_e_department, other_emergency_admissions, number_of_a_e_attendances_type_1, number_of_a_e_attendances_type_2, number_of_a_e_attendances_other_a_e_department, number_of_attendances_over_4hrs_type_1, number_of_attendances_over_4hrs_type_2, number_of_attendances_over_4hrs_other_a_e_department
    INTO NAME column_name VALUE raw_value
)
WHERE NOT regexp_full_match(trim(raw_value), '-?[0-9]+')
)
SELECT b.domain, b.file_name, b.row_no, h.header_name AS column_name, b.raw_value
FROM bad b LEFT JOIN header_names h ON h.domain = b.domain AND h.file_name = b.file_name AND h.column_name = b.column_name
