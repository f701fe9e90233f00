"""Organisation dimension, admissions and attendances facts, and the admissions dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.text import bracket_label
from periodmart.operators.filters import active_only
from periodmart.operators.reshape import unpivot_groups
from periodmart.operators.snapshot import enrich_with_dimension, latest_period_value, smallest_at_latest
from periodmart.plans.ae_schema import ATTENDANCE_CELLS, NO_CURRENT_PARENT
from periodmart.plans.staging import admissions_total

FACT_KEYS = ["period", "period_date", "org_code", "org_name", "parent_org"]


def dim_org(stg: DataFrame) -> DataFrame:
    """One row per organisation ever staged, active or not.

    current_parent_org: the organisation's parent in the globally latest month (the
    smallest by code point if several), or 'No current assignment'.
    current_org_name: the name at the organisation's own latest month, carried
    forward after it stops reporting (smallest non-NULL at that month, else NULL).

    One aggregate keyed on org_code (map-side partial aggregation keeps a hot code
    cheap) takes each organisation's own latest month with its smallest parent and
    name there. An organisation reported in the global latest month exactly when its
    own latest month is that month, so the global month is the maximum over the
    per-organisation rows, not another pass over staging.
    """
    order = F.unix_date("period_date")
    per_org = stg.groupBy("org_code").agg(
        F.max("period_date").alias("_last"),
        smallest_at_latest(order, F.col("parent_org")).alias("_parent"),
        smallest_at_latest(order, F.col("org_name")).alias("current_org_name"))
    latest = per_org.select(F.max("_last")).scalar()
    parent_now = F.when(F.col("_last") == latest, F.col("_parent"))
    return per_org.select("org_code", F.coalesce(parent_now, F.lit(NO_CURRENT_PARENT)).alias("current_parent_org"),
                          "current_org_name")


def latest_org_name(stg: DataFrame) -> DataFrame:
    """Per organisation, its own latest month and the name reported then."""
    return stg.groupBy("org_code").agg(
        F.max("period_date").alias("name_period_date"),
        smallest_at_latest(F.unix_date("period_date"), F.col("org_name")).alias("current_org_name"))


def distinct_org_codes(stg: DataFrame) -> DataFrame:
    """Every organisation code ever staged with its span of months and row count."""
    return stg.groupBy("org_code").agg(
        F.min("period_date").alias("first_period_date"),
        F.max("period_date").alias("last_period_date"),
        F.count(F.lit(1)).alias("rows"))


def entity_label(dim: DataFrame) -> DataFrame:
    """Display label NAME[CODE] per organisation."""
    return dim.select("org_code", bracket_label(F.col("current_org_name"), F.col("org_code")).alias("Org"))


def latest_snapshot_rows(stg: DataFrame) -> DataFrame:
    """Identifiers of staged rows in the globally latest month; repeats stay."""
    latest = latest_period_value(stg)
    return stg.where(F.col("period_date") == latest).select("period", "org_code", "parent_org", "org_name",
                                                            "period_date")


def fact_ae_admissions(stg: DataFrame) -> DataFrame:
    """Emergency admissions per active organisation and month (one row per staged row)."""
    return active_only(stg).select(
        *FACT_KEYS,
        "emergency_admissions_type_1", "emergency_admissions_type_2", "emergency_admissions_other",
        admissions_total().alias("total_emergency_admissions"),
        "other_emergency_admissions",
        F.col("patients_waited_4_12hrs_dta").alias("admissions_waited_4_12hrs"),
        F.col("patients_waited_12plus_hrs_dta").alias("admissions_waited_12plus_hrs"))


def fact_ae_attendances(stg: DataFrame) -> DataFrame:
    """Attendances and over-four-hour attendances in long form: six rows per staged row.

    (type, booked) cells with NULL measures are kept. One scan, no union.
    """
    return unpivot_groups(active_only(stg), FACT_KEYS, ["type", "booked"],
                          ["attendances", "attendances_over_4hrs"], ATTENDANCE_CELLS)


def admissions_dataset(admissions: DataFrame, dim: DataFrame) -> DataFrame:
    """The admissions fact with current name and region and the ``Org`` label.

    History rows carry the current name and region, not the month's own.
    """
    joined = enrich_with_dimension(admissions, dim, "org_code")
    return joined.select(*admissions.columns, "current_parent_org", "current_org_name",
                         bracket_label(F.col("current_org_name"), F.col("org_code")).alias("Org"))
