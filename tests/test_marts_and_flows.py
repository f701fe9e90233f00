"""Dimension, facts, flows and dashboard queries on a small hand-made staging table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodmart.operators.edges import flow_balance, sankey_links
from periodmart.plans import checks, dashboard, marts
from periodmart.plans.ae_schema import IDENTIFIERS, MEASURES
from periodmart.plans.flows import ADMISSION_INTERIOR, admission_flow, attendance_flow
from periodmart.plans.staging import STG_COLUMNS

MAY, JUN = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


def stg_row(period, code, parent, name, date, active=True, **measures):
    values = {m: 0 for m in MEASURES}
    values.update(measures)
    return (period, code, parent, name, *[values[m] for m in MEASURES], date, active)


def stg_frame(spark, rows):
    schema = ", ".join([f"{c} string" for c in IDENTIFIERS] + [f"{m} bigint" for m in MEASURES]
                       + ["period_date date", "has_ae_attendance_data boolean"])
    return spark.createDataFrame(rows, schema).select(*STG_COLUMNS)


# Made-up organisations and figures for the test. The worked example: one
# organisation in the latest month.
WORKED = dict(ae_attendances_type_1=100, ae_attendances_booked_type_1=10, attendances_over_4hrs_type_1=35,
              attendances_over_4hrs_booked_type_1=5, ae_attendances_type_2=20, ae_attendances_booked_type_2=2,
              attendances_over_4hrs_type_2=4, ae_attendances_other=50, ae_attendances_booked_other=5,
              attendances_over_4hrs_other=1, emergency_admissions_type_1=30, emergency_admissions_type_2=3,
              emergency_admissions_other=7, patients_waited_4_12hrs_dta=6, patients_waited_12plus_hrs_dta=4)


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        stg_row("E-JUNE-2026", "R1", "REGION A ", "FIRST NAME", JUN, **WORKED),
        stg_row("E-MAY-2026", "R1", "REGION B", "OLD NAME", MAY, ae_attendances_type_1=1),
        # Renamed, then absent from the latest month: name kept, no current parent.
        stg_row("E-MAY-2026", "R2", "REGION A ", "GONE NAME", MAY, ae_attendances_type_1=5),
        # Never active: in the dimension, in neither fact.
        stg_row("E-JUNE-2026", "R3", "REGION A ", None, JUN, active=False),
    ]
    return stg_frame(spark, rows)


def edges_dict(df):
    return {(r["Source"], r["Target"]): r["Value"] for r in df.collect()}


def test_dim_org_cases(spark, worked):
    dim = {r["org_code"]: (r["current_parent_org"], r["current_org_name"]) for r in marts.dim_org(worked).collect()}
    assert dim == {"R1": ("REGION A ", "FIRST NAME"), "R2": ("No current assignment", "GONE NAME"),
                   "R3": ("REGION A ", None)}


def test_dim_org_ties_are_deterministic(spark):
    rows = [stg_row("E-JUNE-2026", "R1", "P2", "B NAME", JUN), stg_row("E-JUNE-2026", "R1", "P1", None, JUN),
            stg_row("E-JUNE-2026", "R1", None, "A NAME", JUN)]
    dim = marts.dim_org(stg_frame(spark, rows)).collect()
    assert [(r["current_parent_org"], r["current_org_name"]) for r in dim] == [("P1", "A NAME")]


def test_facts_fan_out(spark, worked):
    adm = marts.fact_ae_admissions(worked)
    att = marts.fact_ae_attendances(worked)
    assert att.count() == 6 * adm.count() == 18
    totals = {r["period_date"]: r["total_emergency_admissions"] for r in adm.where(F.col("org_code") == "R1").collect()}
    assert totals == {JUN: 40, MAY: 0}


def test_worked_flow_corrected_and_published(spark, worked):
    dim, adm, att = marts.dim_org(worked), marts.fact_ae_admissions(worked), marts.fact_ae_attendances(worked)
    corrected = edges_dict(admission_flow(att, adm, dim, "corrected"))
    published = edges_dict(admission_flow(att, adm, dim, "published"))
    assert len(corrected) == len(published) == 15
    assert [corrected[(t, "Not admitted")] for t in ("Type 1", "Type 2", "Other")] == [80, 19, 48]
    assert [published[(t, "Not admitted")] for t in ("Type 1", "Type 2", "Other")] == [50, 16, 49]
    assert corrected[("Emergency Admissions", "Waited under 4 hrs")] == 30
    assert corrected[("unplanned", "Type 1")] == 100 and corrected[("booked", "Type 1")] == 10
    flow = attendance_flow(att, dim)
    assert edges_dict(flow)[("Type 1", "Within 4 hrs")] == 70
    assert flow.select("period_date").distinct().collect()[0][0] == JUN
    balance = flow_balance(admission_flow(att, adm, dim).withColumn("flow", F.lit("admission")), ["flow", "Org"],
                           ADMISSION_INTERIOR)
    assert all(r["balanced"] for r in balance.collect())


def test_flow_null_rules(spark):
    rows = [stg_row("E-JUNE-2026", "R1", "P", "N", JUN, ae_attendances_type_2=None, ae_attendances_booked_type_2=None,
                    attendances_over_4hrs_type_2=3)]
    stg = stg_frame(spark, rows)
    flow = edges_dict(attendance_flow(marts.fact_ae_attendances(stg), marts.dim_org(stg)))
    assert flow[("unplanned", "Type 2")] is None
    assert flow[("Type 2", "Within 4 hrs")] is None
    assert flow[("Type 2", "Over 4 hrs")] == 3


def test_wait_percentages_and_zero_admissions(spark, worked):
    dataset = marts.admissions_dataset(marts.fact_ae_admissions(worked), marts.dim_org(worked))
    pct = {r["period_date"]: (r["pct_admitted_in_4_12_hrs"], r["pct_admitted_after_12_hrs"])
           for r in dashboard.wait_percentages(dataset).collect()}
    assert pct[JUN] == (15.0, 10.0)
    assert pct[MAY] == (None, None)


def test_admissions_dataset_labels_and_history(spark, worked):
    dataset = marts.admissions_dataset(marts.fact_ae_admissions(worked), marts.dim_org(worked))
    rows = dataset.where(F.col("org_code") == "R1").collect()
    assert {r["Org"] for r in rows} == {"FIRST NAME[R1]"}
    assert {r["current_parent_org"] for r in rows} == {"REGION A "}
    assert {r["parent_org"] for r in rows} == {"REGION A ", "REGION B"}


def test_sankey_orders_and_caps(spark, worked):
    dim, att = marts.dim_org(worked), marts.fact_ae_attendances(worked)
    links = sankey_links(attendance_flow(att, dim), 5).collect()
    assert len(links) == 5
    assert [(r["Source"], r["Target"]) for r in links] == sorted((r["Source"], r["Target"]) for r in links)


def test_checks_report_planted_violations(spark):
    rows = [stg_row("E-JUNE-2026", "R1", "P", "N", JUN), stg_row("E-JUNE-2026", "R1", "P", "N", JUN),
            stg_row("E-June-2026", "R1", "P", "N", JUN), stg_row("E-JUNE-2026", "R2", "P", "N", JUN)]
    stg = stg_frame(spark, rows)
    dupes = checks.check_unique(stg).collect()
    assert [(r["period"], r["org_code"], r["row_count"]) for r in dupes] == [("E-JUNE-2026", "R1", 2)]


def test_top_admission_months_ranks_with_ties(spark):
    rows = [stg_row(f"E-X-{m}", "R1", "P", "N", dt.date(2026, m, 1), emergency_admissions_type_1=v)
            for m, v in [(1, 5), (2, 9), (3, 9), (4, 1)]]
    stg = stg_frame(spark, rows)
    dataset = marts.admissions_dataset(marts.fact_ae_admissions(stg), marts.dim_org(stg))
    top = [(r["rank"], r["period_date"].month) for r in dashboard.top_admission_months(dataset, 3).collect()]
    assert top == [(1, 2), (2, 3), (3, 1)]


def test_pivot_by_region_agrees_with_region_totals(spark):
    from tests.conftest import tables
    from periodmart.plans.model import AeModels

    m = AeModels(spark, tables("sf0.001"))
    long = {(r["current_parent_org"], r["period_date"]): r["ae_admissions"]
            for r in dashboard.admissions_by_region_month(m.dataset).collect()}
    wide = dashboard.admissions_pivot_by_region(m.dataset)
    regions = [c for c in wide.columns if c != "period_date"]
    assert set(regions) == {r for r, _ in long}
    for row in wide.collect():
        for region in regions:
            expected = long.get((region, row["period_date"]))
            assert row[region] == (None if expected is None else float(expected))
