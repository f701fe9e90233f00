"""Published column wording of the monthly emergency-department files.

These texts must match the publisher's headers exactly (case, spaces, '&', and the
'hs' typo in the 4-12 hour wait column). Everything downstream is keyed on the
staging names on the right.
"""

from __future__ import annotations

from periodmart.functions.text import snake_name

# Identifier headers, always the first four fields of a file, with staging names.
IDENTIFIER_HEADERS = [
    ("Period", "period"),
    ("Org Code", "org_code"),
    ("Parent Org", "parent_org"),
    ("Org name", "org_name"),
]

# The 18 measure headers of the current 22-column layout, in the publisher's order,
# with their staging names.
MEASURE_HEADERS = [
    ("A&E attendances Type 1", "ae_attendances_type_1"),
    ("A&E attendances Type 2", "ae_attendances_type_2"),
    ("A&E attendances Other A&E Department", "ae_attendances_other"),
    ("A&E attendances Booked Appointments Type 1", "ae_attendances_booked_type_1"),
    ("A&E attendances Booked Appointments Type 2", "ae_attendances_booked_type_2"),
    ("A&E attendances Booked Appointments Other Department", "ae_attendances_booked_other"),
    ("Attendances over 4hrs Type 1", "attendances_over_4hrs_type_1"),
    ("Attendances over 4hrs Type 2", "attendances_over_4hrs_type_2"),
    ("Attendances over 4hrs Other Department", "attendances_over_4hrs_other"),
    ("Attendances over 4hrs Booked Appointments Type 1", "attendances_over_4hrs_booked_type_1"),
    ("Attendances over 4hrs Booked Appointments Type 2", "attendances_over_4hrs_booked_type_2"),
    ("Attendances over 4hrs Booked Appointments Other Department", "attendances_over_4hrs_booked_other"),
    ("Patients who have waited 4-12 hs from DTA to admission", "patients_waited_4_12hrs_dta"),
    ("Patients who have waited 12+ hrs from DTA to admission", "patients_waited_12plus_hrs_dta"),
    ("Emergency admissions via A&E - Type 1", "emergency_admissions_type_1"),
    ("Emergency admissions via A&E - Type 2", "emergency_admissions_type_2"),
    ("Emergency admissions via A&E - Other A&E department", "emergency_admissions_other"),
    ("Other emergency admissions", "other_emergency_admissions"),
]

# Older wording of six measures (files before April 2019), by staging name. When a
# file has both wordings the current one wins.
LEGACY_HEADERS = [
    ("Number of A&E attendances Type 1", "ae_attendances_type_1"),
    ("Number of A&E attendances Type 2", "ae_attendances_type_2"),
    ("Number of A&E attendances Other A&E Department", "ae_attendances_other"),
    ("Number of attendances over 4hrs Type 1", "attendances_over_4hrs_type_1"),
    ("Number of attendances over 4hrs Type 2", "attendances_over_4hrs_type_2"),
    ("Number of attendances over 4hrs Other A&E Department", "attendances_over_4hrs_other"),
]

# Free-text column some current files append; loaded, then dropped by staging.
NOTE_HEADERS = ["Data quality note"]

IDENTIFIERS = [name for _, name in IDENTIFIER_HEADERS]
MEASURES = [name for _, name in MEASURE_HEADERS]

# Raw (loaded) column names: the headers normalised to snake case.
RAW_IDENTIFIER_COLUMNS = [snake_name(h) for h, _ in IDENTIFIER_HEADERS]
RAW_MEASURE_COLUMNS = [snake_name(h) for h, _ in MEASURE_HEADERS]
RAW_LEGACY_COLUMNS = [snake_name(h) for h, _ in LEGACY_HEADERS]
RAW_NOTE_COLUMNS = [snake_name(h) for h in NOTE_HEADERS]
RAW_COLUMNS = RAW_IDENTIFIER_COLUMNS + RAW_MEASURE_COLUMNS + RAW_LEGACY_COLUMNS + RAW_NOTE_COLUMNS

# Staging measure name -> raw column names holding it, current wording first.
MEASURE_SOURCES: dict[str, list[str]] = {name: [snake_name(h)] for h, name in MEASURE_HEADERS}
for _header, _name in LEGACY_HEADERS:
    MEASURE_SOURCES[_name].append(snake_name(_header))

# Attendance measures whose sum marks an organisation as active.
ACTIVITY_MEASURES = [
    "ae_attendances_type_1", "ae_attendances_type_2", "ae_attendances_other",
    "ae_attendances_booked_type_1", "ae_attendances_booked_type_2", "ae_attendances_booked_other",
]

# Emergency admissions by department type; their sum is the admissions total.
ADMISSION_MEASURES = ["emergency_admissions_type_1", "emergency_admissions_type_2", "emergency_admissions_other"]

# Department types with their (attendances, over-4-hours) columns, unplanned then booked.
DEPARTMENT_TYPES = ["Type 1", "Type 2", "Other"]
ATTENDANCE_CELLS = [
    ("Type 1", "unplanned", "ae_attendances_type_1", "attendances_over_4hrs_type_1"),
    ("Type 2", "unplanned", "ae_attendances_type_2", "attendances_over_4hrs_type_2"),
    ("Other", "unplanned", "ae_attendances_other", "attendances_over_4hrs_other"),
    ("Type 1", "booked", "ae_attendances_booked_type_1", "attendances_over_4hrs_booked_type_1"),
    ("Type 2", "booked", "ae_attendances_booked_type_2", "attendances_over_4hrs_booked_type_2"),
    ("Other", "booked", "ae_attendances_booked_other", "attendances_over_4hrs_booked_other"),
]
ADMISSIONS_BY_TYPE = {
    "Type 1": "emergency_admissions_type_1",
    "Type 2": "emergency_admissions_type_2",
    "Other": "emergency_admissions_other",
}

# Code marking the national total row, compared trimmed and upper-cased.
TOTAL_MARKER = "TOTAL"
# Parent shown for organisations absent from the latest month.
NO_CURRENT_PARENT = "No current assignment"
# Index pages of a collection end with this path.
INDEX_PAGE_SUFFIX = "ae-waiting-times-and-activity/"
# A fiscal-year page link names its year as '<prefix>YYYY-YY'.
YEAR_PAGE_PATTERN = r"ae-attendances-and-emergency-admissions-(\d{4})-\d{2}"
# First fiscal year published as CSV.
FIRST_CSV_YEAR = 2018
