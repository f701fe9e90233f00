SELECT org_code, has_ae_attendance_data FROM flags
