SELECT domain, file_name, row_no, period, org_code, parent_org, org_name, a_e_attendances_type_1, a_e_attendances_type_2, a_e_attendances_other_a_e_department, a_e_attendances_booked_appointments_type_1, a_e_attendances_booked_appointments_type_2, a_e_attendances_booked_appointments_other_department, attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other_department, attendances_over_4hrs_booked_appointments_type_1, attendances_over_4hrs_booked_appointments_type_2, attendances_over_4hrs_booked_appointments_other_department, patients_who_have_waited_4_12_hs_from_dta_to_admission, patients_who_have_waited_12_hrs_from_dta_to_admission, emergency_admissions_via_a_e_type_1, emergency_admissions_via_a_e_type_2, emergency_admissions_via_a_e_other_a_e_department, other_emergency_admissions, number_of_a_e_attendances_type_1, number_of_a_e_attendances_type_2, number_of_a_e_attendances_other_a_e_department, number_of_attendances_over_4hrs_type_1, number_of_attendances_over_4hrs_type_2, number_of_attendances_over_4hrs_other_a_e_department, data_quality_note
FROM loaded
