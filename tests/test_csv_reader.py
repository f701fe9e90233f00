"""Reading drifting CSV headers by name: BOM, CRLF, quoted commas, reordered and missing columns."""

import os

BOM = "\ufeff"


def write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def make_files(root):
    coll = os.path.join(root, "coll")
    # Made-up provider rows for the test.
    write(coll, "current.csv", 'Period,Org Code,Org name,Count A\r\nP-MAY-2020,R1,"NAME, WITH COMMA",5\r\n'
                               'P-MAY-2020,R2,"SAYS ""HI""",\r\n')
    write(coll, "reordered.csv", BOM + 'Count A,Org Code,Period,Org name,Note\r\n7,R3,P-JUNE-2020,N3,late fix\r\n')
    write(coll, "short.csv", "Period,Org Code,Org name\r\nP-JULY-2020,R4,N4\r\n")
    write(coll, "header_only.csv", "Period,Org Code,Org name,Count A\r\n")
    write(coll, "empty.csv", "")
    write(coll, "notes.txt", "not a csv")
    return root


def test_csv_folder_to_raw_table_to_staging(spark, scratch_dir):
    from periodmart.plans import staging, warehouse

    root = os.path.join(scratch_dir, "csv")
    coll = os.path.join(root, "ae_demo")
    # Made-up monthly files: a current header with a note column and a legacy header.
    write(coll, "May-2020.csv",
          "Period,Org Code,Parent Org,Org name,A&E attendances Type 1,Other emergency admissions,Data quality note\r\n"
          'E-MAY-2020,R1,REGION ,"NAME, ONE",12,3,revised\r\nE-MAY-2020,TOTAL,TOTAL,TOTAL,12,3,\r\n')
    write(coll, "Jan-2017.csv",
          "Period,Org Code,Parent Org,Org name,Number of A&E attendances Type 1,Other emergency admissions\r\n"
          "E-JANUARY-2017,R1,REGION ,NAME ONE,*,1\r\n")
    raw = warehouse.load_csv_domain(spark, root, "ae_demo", root=os.path.join(scratch_dir, "wh"))
    assert raw.count() == 3
    again = warehouse.load_csv_domain(spark, root, "ae_demo", root=os.path.join(scratch_dir, "wh"))
    assert again.count() == 3
    stg = staging.stg_ae_data(staging.conform_columns(again))
    got = {r["period"]: (r["ae_attendances_type_1"], r["other_emergency_admissions"], r["has_ae_attendance_data"])
           for r in stg.collect()}
    assert got == {"E-MAY-2020": (12, 3, True), "E-JANUARY-2017": (None, 1, True)}
