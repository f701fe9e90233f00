"""Latest-month flow edges for the Sankey charts.

Each flow aggregates the facts of the latest month once per organisation (one
shuffle), joins the dimension, and emits its edges with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.text import bracket_label
from periodmart.operators.edges import edges_from_columns
from periodmart.operators.snapshot import latest_period_value
from periodmart.plans.ae_schema import ADMISSIONS_BY_TYPE, DEPARTMENT_TYPES

GROUP = ["period_date", "Org", "current_parent_org"]
BOOKING = ["unplanned", "booked"]
EDGE_COLUMNS = GROUP + ["Source", "Target", "Value"]

# Column-name friendly tokens for the department types.
_SLUG = {"Type 1": "t1", "Type 2": "t2", "Other": "oth"}


def _sum_if(cond, value: str):
    return F.sum(F.when(cond, F.col(value)))


def _attendance_sums(attendances: DataFrame, latest=None) -> DataFrame:
    """Per organisation in the latest month: attendance sums per (type, booking),
    per type, over-4-hours per type, and the row count per type."""
    if latest is None:
        latest = latest_period_value(attendances)
    month = attendances.where(F.col("period_date") == latest)
    aggs = []
    for t in DEPARTMENT_TYPES:
        s = _SLUG[t]
        is_t = F.col("type") == t
        for b in BOOKING:
            aggs.append(_sum_if(is_t & (F.col("booked") == b), "attendances").alias(f"att_{s}_{b}"))
        aggs.append(_sum_if(is_t, "attendances").alias(f"att_{s}"))
        aggs.append(_sum_if(is_t, "attendances_over_4hrs").alias(f"over_{s}"))
        aggs.append(F.count_if(is_t).alias(f"n_att_{s}"))
    return month.groupBy("org_code", "period_date").agg(*aggs)


def _with_labels(per_org: DataFrame, dim: DataFrame) -> DataFrame:
    return per_org.join(dim, "org_code", "inner").withColumn(
        "Org", bracket_label(F.col("current_org_name"), F.col("org_code")))


def _booking_specs():
    return [(b, t, f"att_{_SLUG[t]}_{b}") for t in DEPARTMENT_TYPES for b in BOOKING]


def attendance_flow(attendances: DataFrame, dim: DataFrame, latest=None) -> DataFrame:
    """12 edges per organisation: booking status -> type, type -> within/over 4 hours.

    ``latest`` (a scalar column) is the attendances fact's latest month, computed
    from it when not given.
    """
    sums = _with_labels(_attendance_sums(attendances, latest), dim)
    for t in DEPARTMENT_TYPES:
        s = _SLUG[t]
        sums = sums.withColumn(f"within_{s}", F.col(f"att_{s}") - F.col(f"over_{s}"))
    specs = _booking_specs()
    specs += [(t, "Over 4 hrs", f"over_{_SLUG[t]}") for t in DEPARTMENT_TYPES]
    specs += [(t, "Within 4 hrs", f"within_{_SLUG[t]}") for t in DEPARTMENT_TYPES]
    return edges_from_columns(sums, GROUP, specs)


def _admission_sums(admissions: DataFrame, latest) -> DataFrame:
    month = admissions.where(F.col("period_date") == latest)
    return month.groupBy("org_code", "period_date").agg(
        *[F.sum(col).alias(f"adm_{_SLUG[t]}") for t, col in ADMISSIONS_BY_TYPE.items()],
        F.sum("emergency_admissions_type_2").alias("adm_t2_for_other"),
        F.sum("total_emergency_admissions").alias("adm_total"),
        F.sum("admissions_waited_4_12hrs").alias("adm_4_12"),
        F.sum("admissions_waited_12plus_hrs").alias("adm_12plus"),
        F.count(F.lit(1)).alias("n_adm"))


def admission_flow(attendances: DataFrame, admissions: DataFrame, dim: DataFrame,
                   mode: str = "corrected", latest=None) -> DataFrame:
    """15 edges per organisation: booking -> type -> admitted or not -> wait band.

    ``mode="corrected"``: type -> 'Not admitted' is the type's attendances minus
    its admissions, so every type node balances.

    ``mode="published"``: the published dashboard's arithmetic. It joins each
    admissions row to every attendances row of the same organisation, month and
    type (two booking rows per type), so admissions are subtracted once per pair,
    and 'Other' subtracts Type 2 admissions. The pair sums are computed from
    per-organisation sums and counts (sum over pairs of x = sum(x) * count of the
    other side) so no pairs are materialised; groups without pairs get no edge.
    """
    if latest is None:
        latest = latest_period_value(attendances)
    att = _attendance_sums(attendances, latest)
    adm = _admission_sums(admissions, latest)
    both = att.join(adm, ["org_code", "period_date"], "left")
    sums = _with_labels(both, dim)
    specs = _booking_specs()
    for t in DEPARTMENT_TYPES:
        s = _SLUG[t]
        if mode == "corrected":
            not_admitted = F.col(f"att_{s}") - F.col(f"adm_{s}")
        elif mode == "published":
            sub = "adm_t2_for_other" if t == "Other" else f"adm_{s}"
            not_admitted = F.col(f"att_{s}") * F.col("n_adm") - F.col(sub) * F.col(f"n_att_{s}")
            sums = sums.withColumn(f"pairs_{s}", F.coalesce(F.col("n_adm"), F.lit(0)) * F.col(f"n_att_{s}") > 0)
        else:
            raise ValueError(f"unknown mode {mode!r}")
        sums = sums.withColumn(f"not_adm_{s}", not_admitted)
        specs.append((t, "Not admitted", f"not_adm_{s}") + ((f"pairs_{s}",) if mode == "published" else ()))
        specs.append((t, "Emergency Admissions", f"adm_{s}"))
    sums = sums.withColumn("under_4", F.col("adm_total") - (F.col("adm_4_12") + F.col("adm_12plus")))
    specs += [("Emergency Admissions", "Waited under 4 hrs", "under_4"),
              ("Emergency Admissions", "Waited 4-12 hrs", "adm_4_12"),
              ("Emergency Admissions", "Waited > 12 hrs", "adm_12plus")]
    return edges_from_columns(sums, GROUP, specs)


ATTENDANCE_INTERIOR = DEPARTMENT_TYPES
ADMISSION_INTERIOR = DEPARTMENT_TYPES + ["Emergency Admissions"]
