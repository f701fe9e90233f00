SELECT domain, file_name, row_no,
       CAST(coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0)
            + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0)
            + coalesce(ae_attendances_booked_other, 0) AS BIGINT) AS activity_total,
       CAST(emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other AS BIGINT)
           AS total_emergency_admissions
FROM kept
