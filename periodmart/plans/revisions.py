"""One row per organisation and month, organisations over time, and what a new build changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.operators.filters import active_only
from periodmart.plans import marts
from periodmart.plans.ae_schema import ACTIVITY_MEASURES, MEASURES
from periodmart.plans.staging import admissions_total

KEY = ["org_code", "period_date"]
VALUES = ["parent_org", "org_name", *MEASURES]
RESOLVED = [*KEY, *VALUES, "domain", "file_name", "superseded_rows"]


def newest_rows(staged: DataFrame) -> DataFrame:
    """Of each organisation and month, the different rows of the file fetched last.

    ``staged`` is staging with each row's domain, file_name and fetched_at. ``copies`` counts a
    row's repeats, ``key_rows`` all staged rows of its key and ``variants`` the different rows left
    for it. Rows are shuffled and sorted once, by organisation, month, file and values; every step
    after that finds a key's rows and their repeats together, and holds those of one key only.
    """
    by_key, file = Window.partitionBy(*KEY), ["fetched_at", "file_name", "domain"]
    repeats, order = Window.partitionBy(*KEY, *file, *VALUES), F.struct(*file)
    placed = staged.select(*KEY, *VALUES, *file, F.row_number().over(by_key.orderBy(*file, *VALUES)).alias("place"))
    newest = (placed.withColumns({"newest": F.max(order).over(by_key), "key_rows": F.count(F.lit(1)).over(by_key)})
              .where(order.eqNullSafe(F.col("newest"))))
    different = (newest.withColumns({"first": F.min("place").over(repeats), "copies": F.count(F.lit(1)).over(repeats)})
                 .where("place = first"))
    return different.select(*KEY, *VALUES, "domain", "file_name", "key_rows", "copies",
                            F.count(F.lit(1)).over(by_key).alias("variants"))


def resolved_rows(newest: DataFrame) -> DataFrame:
    """Keys for which the newest file has a single row, with the rows that other files held."""
    return newest.where("variants = 1").withColumn("superseded_rows", F.col("key_rows") - F.col("copies")).select(*RESOLVED)


def conflicting_rows(newest: DataFrame) -> DataFrame:
    """Quarantine: the rows of keys for which the newest file has different ones."""
    return newest.where("variants > 1").select(*KEY, *VALUES, "domain", "file_name", "copies")


def org_history(stg: DataFrame) -> DataFrame:
    """From when until when each organisation had which region and name.

    Rows are first brought down to one for each organisation and month, so the windows sort
    months only. A value not given in a month is that of the month reported before.
    """
    monthly = stg.groupBy(*KEY).agg(F.min("parent_org").alias("parent_org"), F.min("org_name").alias("org_name"))
    by_month = Window.partitionBy("org_code").orderBy("period_date")
    values = F.struct("parent_org", "org_name")
    filled = monthly.select(*KEY, *[F.last(c, ignorenulls=True).over(by_month).alias(c) for c in ("parent_org", "org_name")])
    starts = filled.withColumn("first", F.row_number().over(by_month) == 1).withColumn(
        "same", F.lag(values).over(by_month).eqNullSafe(values)).where("first or not same")
    return starts.select("org_code", F.col("period_date").alias("valid_from"),
                         F.lead("period_date").over(by_month).alias("valid_to"), "parent_org", "org_name")


def sum_of_given(columns: list[str]) -> Column:
    """Sum across a row without its NULLs; NULL if there is nothing else."""
    return F.when(F.coalesce(*columns).isNotNull(), sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)))


def compare_builds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Organisations and months whose figures or region differ between two builds of staging.

    The rows of both meet in one aggregate; only its sums are joined with the regions.
    """
    builds, names = {"before": before, "after": after}, ["admissions", "attendances", "region"]
    rows = [active_only(stg).select(*KEY, F.lit(side).alias("build"), admissions_total().alias("admissions"),
                                    sum_of_given(ACTIVITY_MEASURES).alias("attendances")) for side, stg in builds.items()]
    both = rows[0].unionAll(rows[1]).groupBy(*KEY).agg(
        *[F.max(F.col("build") == side).alias(f"in_{side}") for side in builds],
        *[F.sum(F.when(F.col("build") == side, F.col(c))).alias(f"{c}_{side}") for c in names[:2] for side in builds])
    for side, stg in builds.items():
        region = marts.dim_org(stg).select("org_code", F.col("current_parent_org").alias("region"))
        both = both.join(region, "org_code", "left").withColumn(
            f"region_{side}", F.when(F.col(f"in_{side}"), F.col("region"))).drop("region")
    change = F.when(~F.col("in_before"), "added").when(~F.col("in_after"), "removed").otherwise("changed")
    same = F.col("in_before") & F.col("in_after")
    for c in names:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return both.where(~same).select(*KEY, change.alias("change"), *[f"{c}_{side}" for c in names for side in builds])
