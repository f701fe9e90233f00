"""Staging checks: required values present and (period, org_code) unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.operators import quality
from periodmart.plans import staging

NOT_NULL_COLUMNS = ["period", "org_code", "period_date"]
UNIQUE_KEYS = ["period", "org_code"]


def check_not_null(conformed: DataFrame) -> DataFrame:
    """NULL counts of period, org_code and period_date over organisation rows.

    Rows whose period does not parse count as period_date NULLs, so rows left out
    of staging surface here.
    """
    kept = staging.with_period_date(staging.kept_rows(conformed))
    return quality.check_not_null(kept, NOT_NULL_COLUMNS)


def check_unique(stg: DataFrame) -> DataFrame:
    """(period, org_code) pairs occurring more than once in staging, as exact text."""
    return quality.check_unique(stg, UNIQUE_KEYS, "row_count")


def check_report(conformed: DataFrame, stg: DataFrame) -> DataFrame:
    """Four pass/fail rows: three not-null checks and the uniqueness check."""
    nulls = check_not_null(conformed).select(F.concat(F.lit("not_null_"), "column_name").alias("check_name"),
                                             F.col("null_count").alias("failures"))
    repeated = quality.violation_count(check_unique(stg)).select(
        F.lit("unique_period_org_code").alias("check_name"), "failures")
    return quality.check_report(nulls.unionByName(repeated))
