SELECT domain, file_name, row_no, period, org_code, parent_org, org_name,
       ae_attendances_type_1, ae_attendances_type_2, ae_attendances_other, ae_attendances_booked_type_1, ae_attendances_booked_type_2, ae_attendances_booked_other, attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other, attendances_over_4hrs_booked_type_1, attendances_over_4hrs_booked_type_2, attendances_over_4hrs_booked_other, patients_waited_4_12hrs_dta, patients_waited_12plus_hrs_dta, emergency_admissions_type_1, emergency_admissions_type_2, emergency_admissions_other, other_emergency_admissions
FROM conformed
