-- Shared CTE chain over the input tables (ae_files, ae_raw_rows): lines aligned by
-- header name, conformed to staging names, total rows and unreadable periods left
-- out, the activity flag, the organisation dimension and both facts.
WITH
files_h AS (
    SELECT file_id, domain, file_name, fetched_at, header,
           list_transform(header, lambda h: regexp_replace(regexp_replace(lower(regexp_replace(h, '^' || chr(65279), '')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS names
    FROM ae_files
    WHERE header IS NOT NULL
),
lines_v AS (
    SELECT r.file_id, f.domain, f.file_name, r.row_no, f.names,
           list_concat([r.period, r.org_code, r.parent_org, r.org_name], r.fields) AS vals
    FROM ae_raw_rows r
    JOIN files_h f ON f.file_id = r.file_id
),
loaded AS (
    SELECT file_id, domain, file_name, row_no,
        CASE WHEN list_position(names, 'period') > 0 THEN nullif(vals[list_position(names, 'period')], '') END AS period,
        CASE WHEN list_position(names, 'org_code') > 0 THEN nullif(vals[list_position(names, 'org_code')], '') END AS org_code,
        CASE WHEN list_position(names, 'parent_org') > 0 THEN nullif(vals[list_position(names, 'parent_org')], '') END AS parent_org,
        CASE WHEN list_position(names, 'org_name') > 0 THEN nullif(vals[list_position(names, 'org_name')], '') END AS org_name,
        CASE WHEN list_position(names, 'a_e_attendances_type_1') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_type_1')], '') END AS a_e_attendances_type_1,
        CASE WHEN list_position(names, 'a_e_attendances_type_2') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_type_2')], '') END AS a_e_attendances_type_2,
        CASE WHEN list_position(names, 'a_e_attendances_other_a_e_department') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_other_a_e_department')], '') END AS a_e_attendances_other_a_e_department,
        CASE WHEN list_position(names, 'a_e_attendances_booked_appointments_type_1') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_booked_appointments_type_1')], '') END AS a_e_attendances_booked_appointments_type_1,
        CASE WHEN list_position(names, 'a_e_attendances_booked_appointments_type_2') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_booked_appointments_type_2')], '') END AS a_e_attendances_booked_appointments_type_2,
        CASE WHEN list_position(names, 'a_e_attendances_booked_appointments_other_department') > 0 THEN nullif(vals[list_position(names, 'a_e_attendances_booked_appointments_other_department')], '') END AS a_e_attendances_booked_appointments_other_department,
        CASE WHEN list_position(names, 'attendances_over_4hrs_type_1') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_type_1')], '') END AS attendances_over_4hrs_type_1,
        CASE WHEN list_position(names, 'attendances_over_4hrs_type_2') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_type_2')], '') END AS attendances_over_4hrs_type_2,
        CASE WHEN list_position(names, 'attendances_over_4hrs_other_department') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_other_department')], '') END AS attendances_over_4hrs_other_department,
        CASE WHEN list_position(names, 'attendances_over_4hrs_booked_appointments_type_1') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_booked_appointments_type_1')], '') END AS attendances_over_4hrs_booked_appointments_type_1,
        CASE WHEN list_position(names, 'attendances_over_4hrs_booked_appointments_type_2') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_booked_appointments_type_2')], '') END AS attendances_over_4hrs_booked_appointments_type_2,
        CASE WHEN list_position(names, 'attendances_over_4hrs_booked_appointments_other_department') > 0 THEN nullif(vals[list_position(names, 'attendances_over_4hrs_booked_appointments_other_department')], '') END AS attendances_over_4hrs_booked_appointments_other_department,
        CASE WHEN list_position(names, 'patients_who_have_waited_4_12_hs_from_dta_to_admission') > 0 THEN nullif(vals[list_position(names, 'patients_who_have_waited_4_12_hs_from_dta_to_admission')], '') END AS patients_who_have_waited_4_12_hs_from_dta_to_admission,
        CASE WHEN list_position(names, 'patients_who_have_waited_12_hrs_from_dta_to_admission') > 0 THEN nullif(vals[list_position(names, 'patients_who_have_waited_12_hrs_from_dta_to_admission')], '') END AS patients_who_have_waited_12_hrs_from_dta_to_admission,
        CASE WHEN list_position(names, 'emergency_admissions_via_a_e_type_1') > 0 THEN nullif(vals[list_position(names, 'emergency_admissions_via_a_e_type_1')], '') END AS emergency_admissions_via_a_e_type_1,
        CASE WHEN list_position(names, 'emergency_admissions_via_a_e_type_2') > 0 THEN nullif(vals[list_position(names, 'emergency_admissions_via_a_e_type_2')], '') END AS emergency_admissions_via_a_e_type_2,
        CASE WHEN list_position(names, 'emergency_admissions_via_a_e_other_a_e_department') > 0 THEN nullif(vals[list_position(names, 'emergency_admissions_via_a_e_other_a_e_department')], '') END AS emergency_admissions_via_a_e_other_a_e_department,
        CASE WHEN list_position(names, 'other_emergency_admissions') > 0 THEN nullif(vals[list_position(names, 'other_emergency_admissions')], '') END AS other_emergency_admissions,
        CASE WHEN list_position(names, 'number_of_a_e_attendances_type_1') > 0 THEN nullif(vals[list_position(names, 'number_of_a_e_attendances_type_1')], '') END AS number_of_a_e_attendances_type_1,
        CASE WHEN list_position(names, 'number_of_a_e_attendances_type_2') > 0 THEN nullif(vals[list_position(names, 'number_of_a_e_attendances_type_2')], '') END AS number_of_a_e_attendances_type_2,
        CASE WHEN list_position(names, 'number_of_a_e_attendances_other_a_e_department') > 0 THEN nullif(vals[list_position(names, 'number_of_a_e_attendances_other_a_e_department')], '') END AS number_of_a_e_attendances_other_a_e_department,
        CASE WHEN list_position(names, 'number_of_attendances_over_4hrs_type_1') > 0 THEN nullif(vals[list_position(names, 'number_of_attendances_over_4hrs_type_1')], '') END AS number_of_attendances_over_4hrs_type_1,
        CASE WHEN list_position(names, 'number_of_attendances_over_4hrs_type_2') > 0 THEN nullif(vals[list_position(names, 'number_of_attendances_over_4hrs_type_2')], '') END AS number_of_attendances_over_4hrs_type_2,
        CASE WHEN list_position(names, 'number_of_attendances_over_4hrs_other_a_e_department') > 0 THEN nullif(vals[list_position(names, 'number_of_attendances_over_4hrs_other_a_e_department')], '') END AS number_of_attendances_over_4hrs_other_a_e_department,
        CASE WHEN list_position(names, 'data_quality_note') > 0 THEN nullif(vals[list_position(names, 'data_quality_note')], '') END AS data_quality_note
    FROM lines_v
),
conformed AS (
    SELECT file_id, domain, file_name, row_no, period, org_code, parent_org, org_name,
        coalesce(CASE WHEN regexp_full_match(trim(a_e_attendances_type_1), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_type_1) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_a_e_attendances_type_1), '-?[0-9]+') THEN TRY_CAST(trim(number_of_a_e_attendances_type_1) AS BIGINT) END) AS ae_attendances_type_1,
        coalesce(CASE WHEN regexp_full_match(trim(a_e_attendances_type_2), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_type_2) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_a_e_attendances_type_2), '-?[0-9]+') THEN TRY_CAST(trim(number_of_a_e_attendances_type_2) AS BIGINT) END) AS ae_attendances_type_2,
        coalesce(CASE WHEN regexp_full_match(trim(a_e_attendances_other_a_e_department), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_other_a_e_department) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_a_e_attendances_other_a_e_department), '-?[0-9]+') THEN TRY_CAST(trim(number_of_a_e_attendances_other_a_e_department) AS BIGINT) END) AS ae_attendances_other,
        CASE WHEN regexp_full_match(trim(a_e_attendances_booked_appointments_type_1), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_booked_appointments_type_1) AS BIGINT) END AS ae_attendances_booked_type_1,
        CASE WHEN regexp_full_match(trim(a_e_attendances_booked_appointments_type_2), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_booked_appointments_type_2) AS BIGINT) END AS ae_attendances_booked_type_2,
        CASE WHEN regexp_full_match(trim(a_e_attendances_booked_appointments_other_department), '-?[0-9]+') THEN TRY_CAST(trim(a_e_attendances_booked_appointments_other_department) AS BIGINT) END AS ae_attendances_booked_other,
        coalesce(CASE WHEN regexp_full_match(trim(attendances_over_4hrs_type_1), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_type_1) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_attendances_over_4hrs_type_1), '-?[0-9]+') THEN TRY_CAST(trim(number_of_attendances_over_4hrs_type_1) AS BIGINT) END) AS attendances_over_4hrs_type_1,
        coalesce(CASE WHEN regexp_full_match(trim(attendances_over_4hrs_type_2), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_type_2) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_attendances_over_4hrs_type_2), '-?[0-9]+') THEN TRY_CAST(trim(number_of_attendances_over_4hrs_type_2) AS BIGINT) END) AS attendances_over_4hrs_type_2,
        coalesce(CASE WHEN regexp_full_match(trim(attendances_over_4hrs_other_department), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_other_department) AS BIGINT) END, CASE WHEN regexp_full_match(trim(number_of_attendances_over_4hrs_other_a_e_department), '-?[0-9]+') THEN TRY_CAST(trim(number_of_attendances_over_4hrs_other_a_e_department) AS BIGINT) END) AS attendances_over_4hrs_other,
        CASE WHEN regexp_full_match(trim(attendances_over_4hrs_booked_appointments_type_1), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_booked_appointments_type_1) AS BIGINT) END AS attendances_over_4hrs_booked_type_1,
        CASE WHEN regexp_full_match(trim(attendances_over_4hrs_booked_appointments_type_2), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_booked_appointments_type_2) AS BIGINT) END AS attendances_over_4hrs_booked_type_2,
        CASE WHEN regexp_full_match(trim(attendances_over_4hrs_booked_appointments_other_department), '-?[0-9]+') THEN TRY_CAST(trim(attendances_over_4hrs_booked_appointments_other_department) AS BIGINT) END AS attendances_over_4hrs_booked_other,
        CASE WHEN regexp_full_match(trim(patients_who_have_waited_4_12_hs_from_dta_to_admission), '-?[0-9]+') THEN TRY_CAST(trim(patients_who_have_waited_4_12_hs_from_dta_to_admission) AS BIGINT) END AS patients_waited_4_12hrs_dta,
        CASE WHEN regexp_full_match(trim(patients_who_have_waited_12_hrs_from_dta_to_admission), '-?[0-9]+') THEN TRY_CAST(trim(patients_who_have_waited_12_hrs_from_dta_to_admission) AS BIGINT) END AS patients_waited_12plus_hrs_dta,
        CASE WHEN regexp_full_match(trim(emergency_admissions_via_a_e_type_1), '-?[0-9]+') THEN TRY_CAST(trim(emergency_admissions_via_a_e_type_1) AS BIGINT) END AS emergency_admissions_type_1,
        CASE WHEN regexp_full_match(trim(emergency_admissions_via_a_e_type_2), '-?[0-9]+') THEN TRY_CAST(trim(emergency_admissions_via_a_e_type_2) AS BIGINT) END AS emergency_admissions_type_2,
        CASE WHEN regexp_full_match(trim(emergency_admissions_via_a_e_other_a_e_department), '-?[0-9]+') THEN TRY_CAST(trim(emergency_admissions_via_a_e_other_a_e_department) AS BIGINT) END AS emergency_admissions_other,
        CASE WHEN regexp_full_match(trim(other_emergency_admissions), '-?[0-9]+') THEN TRY_CAST(trim(other_emergency_admissions) AS BIGINT) END AS other_emergency_admissions
    FROM loaded
),
kept AS (
    SELECT * FROM conformed
    WHERE org_code IS NOT NULL AND upper(trim(org_code)) <> 'TOTAL'
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(period, '-', 3), '[0-9]{4}')
                THEN CAST(try_strptime(split_part(period, '-', 2) || ' ' || split_part(period, '-', 3), '%B %Y') AS DATE)
           END AS period_date
    FROM kept
),
staged AS (
    SELECT * FROM parsed WHERE period_date IS NOT NULL
),
flags AS (
    SELECT org_code, sum(coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0) + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0)) > 0 AS has_ae_attendance_data
    FROM staged
    GROUP BY org_code
),
stg AS (
    SELECT s.*, f.has_ae_attendance_data
    FROM staged s JOIN flags f ON f.org_code = s.org_code
),
latest AS (
    SELECT max(period_date) AS d FROM stg
),
org_last AS (
    SELECT org_code, max(period_date) AS d FROM stg GROUP BY org_code
),
dim AS (
    SELECT o.org_code,
           coalesce(p.parent, 'No current assignment') AS current_parent_org,
           n.name AS current_org_name
    FROM org_last o
    LEFT JOIN (SELECT org_code, min(parent_org) AS parent FROM stg
               WHERE period_date = (SELECT d FROM latest) GROUP BY org_code) p ON p.org_code = o.org_code
    LEFT JOIN (SELECT s.org_code, min(s.org_name) AS name FROM stg s
               JOIN org_last l ON l.org_code = s.org_code AND l.d = s.period_date
               GROUP BY s.org_code) n ON n.org_code = o.org_code
),
adm AS (
    SELECT period, period_date, org_code, org_name, parent_org,
           emergency_admissions_type_1, emergency_admissions_type_2, emergency_admissions_other,
           emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other
               AS total_emergency_admissions,
           other_emergency_admissions,
           patients_waited_4_12hrs_dta AS admissions_waited_4_12hrs,
           patients_waited_12plus_hrs_dta AS admissions_waited_12plus_hrs
    FROM stg
    WHERE has_ae_attendance_data
),
att AS (
    SELECT period, period_date, org_code, org_name, parent_org, 'Type 1' AS type, 'unplanned' AS booked,
           ae_attendances_type_1 AS attendances, attendances_over_4hrs_type_1 AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
    UNION ALL
    SELECT period, period_date, org_code, org_name, parent_org, 'Type 2' AS type, 'unplanned' AS booked,
           ae_attendances_type_2 AS attendances, attendances_over_4hrs_type_2 AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
    UNION ALL
    SELECT period, period_date, org_code, org_name, parent_org, 'Other' AS type, 'unplanned' AS booked,
           ae_attendances_other AS attendances, attendances_over_4hrs_other AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
    UNION ALL
    SELECT period, period_date, org_code, org_name, parent_org, 'Type 1' AS type, 'booked' AS booked,
           ae_attendances_booked_type_1 AS attendances, attendances_over_4hrs_booked_type_1 AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
    UNION ALL
    SELECT period, period_date, org_code, org_name, parent_org, 'Type 2' AS type, 'booked' AS booked,
           ae_attendances_booked_type_2 AS attendances, attendances_over_4hrs_booked_type_2 AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
    UNION ALL
    SELECT period, period_date, org_code, org_name, parent_org, 'Other' AS type, 'booked' AS booked,
           ae_attendances_booked_other AS attendances, attendances_over_4hrs_booked_other AS attendances_over_4hrs
    FROM stg WHERE has_ae_attendance_data
),
dataset AS (
    SELECT a.*, d.current_parent_org, d.current_org_name,
           coalesce(d.current_org_name, '') || '[' || a.org_code || ']' AS "Org"
    FROM adm a JOIN dim d ON d.org_code = a.org_code
),
att_latest AS (
    SELECT * FROM att WHERE period_date = (SELECT max(period_date) FROM att)
),
labels AS (
    SELECT org_code, current_parent_org, coalesce(current_org_name, '') || '[' || org_code || ']' AS "Org" FROM dim
),
attendance_edges AS (
    SELECT a.period_date, l."Org", l.current_parent_org, a.booked AS "Source", a.type AS "Target",
           sum(a.attendances) AS "Value"
    FROM att_latest a JOIN labels l ON l.org_code = a.org_code
    GROUP BY ALL
    UNION ALL
    SELECT a.period_date, l."Org", l.current_parent_org, a.type, 'Over 4 hrs', sum(a.attendances_over_4hrs)
    FROM att_latest a JOIN labels l ON l.org_code = a.org_code
    GROUP BY ALL
    UNION ALL
    SELECT a.period_date, l."Org", l.current_parent_org, a.type, 'Within 4 hrs',
           sum(a.attendances) - sum(a.attendances_over_4hrs)
    FROM att_latest a JOIN labels l ON l.org_code = a.org_code
    GROUP BY ALL
),
adm_latest AS (
    SELECT * FROM adm WHERE period_date = (SELECT max(period_date) FROM att)
),
adm_by_org AS (
    SELECT org_code,
           sum(emergency_admissions_type_1) AS a1, sum(emergency_admissions_type_2) AS a2,
           sum(emergency_admissions_other) AS a3, sum(total_emergency_admissions) AS total,
           sum(admissions_waited_4_12hrs) AS w412, sum(admissions_waited_12plus_hrs) AS w12
    FROM adm_latest GROUP BY org_code
),
att_by_org_type AS (
    SELECT period_date, org_code, type, sum(attendances) AS attendances FROM att_latest GROUP BY ALL
),
admission_edges AS (
    SELECT * FROM attendance_edges WHERE "Target" IN ('Type 1', 'Type 2', 'Other')
    UNION ALL
    SELECT t.period_date, l."Org", l.current_parent_org, t.type, 'Not admitted',
           t.attendances - CASE t.type WHEN 'Type 1' THEN b.a1 WHEN 'Type 2' THEN b.a2 ELSE b.a3 END
    FROM att_by_org_type t JOIN labels l ON l.org_code = t.org_code
    LEFT JOIN adm_by_org b ON b.org_code = t.org_code
    UNION ALL
    SELECT t.period_date, l."Org", l.current_parent_org, t.type, 'Emergency Admissions',
           CASE t.type WHEN 'Type 1' THEN b.a1 WHEN 'Type 2' THEN b.a2 ELSE b.a3 END
    FROM att_by_org_type t JOIN labels l ON l.org_code = t.org_code
    LEFT JOIN adm_by_org b ON b.org_code = t.org_code
    UNION ALL
    SELECT o.period_date, l."Org", l.current_parent_org, 'Emergency Admissions', w.target, w.value
    FROM (SELECT DISTINCT period_date, org_code FROM att_latest) o
    JOIN labels l ON l.org_code = o.org_code
    LEFT JOIN adm_by_org b ON b.org_code = o.org_code
    CROSS JOIN LATERAL (VALUES ('Waited under 4 hrs', b.total - (b.w412 + b.w12)),
                               ('Waited 4-12 hrs', b.w412), ('Waited > 12 hrs', b.w12)) w(target, value)
),
monthly AS (
    SELECT period_date,
           CAST(sum(total_emergency_admissions) AS BIGINT) AS ae_admissions,
           CAST(sum(admissions_waited_4_12hrs) AS BIGINT) AS ae_admissions_waiting_4_12_hrs,
           CAST(sum(admissions_waited_12plus_hrs) AS BIGINT) AS ae_admissions_waiting_over_12_hrs
    FROM dataset GROUP BY period_date
),
by_fetch AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.org_code, s.period_date) AS key_rows,
           rank() OVER (PARTITION BY s.org_code, s.period_date
                        ORDER BY f.fetched_at DESC, s.file_name DESC, s.domain DESC) AS age
    FROM staged s JOIN ae_files f ON f.domain = s.domain AND f.file_name = s.file_name
),
newest AS (
    SELECT org_code, period_date, parent_org, org_name,
           ae_attendances_type_1, ae_attendances_type_2, ae_attendances_other,
           ae_attendances_booked_type_1, ae_attendances_booked_type_2, ae_attendances_booked_other,
           attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other,
           attendances_over_4hrs_booked_type_1, attendances_over_4hrs_booked_type_2, attendances_over_4hrs_booked_other,
           patients_waited_4_12hrs_dta, patients_waited_12plus_hrs_dta, emergency_admissions_type_1,
           emergency_admissions_type_2, emergency_admissions_other, other_emergency_admissions,
           domain, file_name, key_rows, count(*) AS copies
    FROM by_fetch WHERE age = 1 GROUP BY ALL
),
resolved AS (
    SELECT * EXCLUDE (key_rows, copies), key_rows - copies AS superseded_rows FROM newest
    QUALIFY count(*) OVER (PARTITION BY org_code, period_date) = 1
)
