"""Staging building blocks on small hand-made rows, odd ones included."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from periodmart.functions.periods import file_period_parts, fiscal_label, period_date
from periodmart.functions.text import bracket_label, snake_name, whole_number
from periodmart.operators.activity import flag_ever_active
from periodmart.operators.filters import drop_summary_rows
from periodmart.operators.projection import coalesce_synonyms, row_total
from periodmart.operators.reshape import unpivot_groups
from periodmart.plans.ae_schema import ATTENDANCE_CELLS


def test_snake_name_rules():
    assert snake_name("\ufeffPeriod") == "period"
    assert snake_name("Org Code") == "org_code"
    assert snake_name("A&E attendances Type 1") == "a_e_attendances_type_1"
    assert snake_name("Patients who have waited 12+ hrs from DTA to admission") == \
        "patients_who_have_waited_12_hrs_from_dta_to_admission"
    assert snake_name("  Data quality note  ") == "data_quality_note"


def test_whole_number(spark):
    texts = ["12", " 7 ", "-3", "0", "*", "", None, "1.5", "+4", "abc", "12 3", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [12, 7, -3, 0, None, None, None, None, None, None, None, None]


def test_drop_summary_rows(spark):
    codes = ["TOTAL", "Total ", "TOTAl", " total", None, "R0001A", "ZZ999", "TOTALS"]
    df = spark.createDataFrame([(c,) for c in codes], "org_code string")
    kept = sorted(r[0] for r in drop_summary_rows(df).collect())
    assert kept == ["R0001A", "TOTALS", "ZZ999"]


def test_period_date_lenient_and_strict(spark):
    rows = [("X-MAY-2021",), ("EDMS-May-2024",), ("EDMS-may-2024-extra",), ("EDMS-MAY2024",),
            ("EDMS-SEPT-2021",), ("EDMS-NOV-2021",), ("TOTAL ",), (None,), ("A-JUNE-226",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(period_date(F.col("p"))).collect()]
    assert got == [dt.date(2021, 5, 1), dt.date(2024, 5, 1), dt.date(2024, 5, 1), None, None, None, None, None,
                   None]


def test_file_period_parts(spark):
    rows = [("EDMS-SEPT-2021",), ("EDMS-MAY-2024",), ("EDMS-MAY2024",), ("a-b-c-d",), ("E-MAY-20x4",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    month, year = file_period_parts(F.col("p"))
    got = [tuple(r) for r in df.select(month, year).collect()]
    assert got == [("Sept", 2021), ("May", 2024), (None, None), (None, None), (None, None), (None, None)]


def test_fiscal_label(spark):
    df = spark.createDataFrame([(2026,), (2099,), (2009,)], "y int")
    assert [r[0] for r in df.select(fiscal_label(F.col("y"))).collect()] == ["2026-27", "2099-00", "2009-10"]


def test_row_totals_null_rules(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (2, 2, 2)], "a long, b long, c long")
    got = [tuple(r) for r in df.select(row_total(["a", "b", "c"], True), row_total(["a", "b", "c"], False)).collect()]
    assert got == [(4, None), (0, None), (6, 6)]


def test_coalesce_synonyms_current_wins(spark):
    df = spark.createDataFrame([("5", "9"), (None, "9"), ("*", "9")], "cur string, old string")
    expr = coalesce_synonyms(["cur", "old", "missing"], df.columns, cast="bigint", convert=whole_number)
    assert [r[0] for r in df.select(expr).collect()] == [5, 9, 9]
    assert df.select(coalesce_synonyms(["nope"], df.columns, cast="bigint")).first()[0] is None


def test_flag_matches_whole_history_window(spark):
    # Hot key, zero-only org, NULL activity and an org activated by a later month.
    rows = [("ZZ999", 0)] * 50 + [("ZZ999", 3), ("A", 0), ("A", 0), ("B", None), ("B", 0), ("C", 0), ("C", 5),
                                  (None, 1), ("D", -2), ("D", 1)]
    df = spark.createDataFrame(rows, "org_code string, act long")
    got = flag_ever_active(df, "org_code", F.coalesce(F.col("act"), F.lit(0)), "flag")
    brute = df.withColumn("flag", F.sum(F.coalesce(F.col("act"), F.lit(0))).over(Window.partitionBy("org_code")) > 0)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_unpivot_keeps_null_cells_and_scans_once(spark):
    cols = sorted({c for cell in ATTENDANCE_CELLS for c in cell[2:]})
    row = {c: None for c in cols}
    row["ae_attendances_type_1"] = 10
    df = spark.createDataFrame([("R1", *[row[c] for c in cols])], ", ".join(["org string"] + [f"{c} long" for c in cols]))
    out = unpivot_groups(df, ["org"], ["type", "booked"], ["attendances", "attendances_over_4hrs"], ATTENDANCE_CELLS)
    rows = out.collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r["attendances"] is None) == 5
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_bracket_label(spark):
    df = spark.createDataFrame([("NAME, WITH COMMA ", "R1"), (None, "R2")], "n string, c string")
    assert [r[0] for r in df.select(bracket_label(F.col("n"), F.col("c"))).collect()] == \
        ["NAME, WITH COMMA [R1]", "[R2]"]
