"""Published reports on organisations: league table, annual statistics, what moved the national
figure, and an audit of what was submitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.operators.neighbors import nearest_neighbors
from periodmart.plans.ae_schema import ACTIVITY_MEASURES, ADMISSION_MEASURES, ADMISSIONS_BY_TYPE, ATTENDANCE_CELLS
from periodmart.plans.staging import activity_total

OVER_4HRS = [over for _, _, _, over in ATTENDANCE_CELLS]
LONG_WAITS = ["patients_waited_4_12hrs_dta", "patients_waited_12plus_hrs_dta"]
USUAL_MONTHS = 12
DIGITS = 10 ** 9


def filled_sum(columns: list[str]) -> Column:
    """Sum across a row, each NULL as 0."""
    return reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in columns])


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole; NULL without a whole."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def fraction_digits(part: Column, whole: Column, groups: int = 3) -> Column:
    """The exact value of a fraction as an array that sorts as the fractions do, equal only where they are.

    Its whole number, then groups of nine decimal digits by long division. Three groups part
    any two different fractions whose denominators are below nine billion.
    """
    found, rest = [], part
    for _ in range(groups + 1):
        found.append(F.round((rest - F.pmod(rest, whole)) / whole).cast("long"))
        rest = F.pmod(rest, whole) * DIGITS
    return F.array(*found)


def trust_league_table(performance: DataFrame, dim: DataFrame, labels: DataFrame) -> DataFrame:
    """Four-hour performance in the latest month, its change on the year before, and the rank in the region.

    Organisations share a rank only if their shares are the same fraction, whatever the rounding.
    """
    latest = performance.select(F.max("period_date")).scalar()
    now = performance.where(F.col("period_date") == latest)
    before = performance.where(F.col("period_date") == F.add_months(latest, -12)).select(
        "org_code", F.col("pct_within_4hrs").alias("pct_year_before"))
    rows = now.join(dim.select("org_code", "current_parent_org"), "org_code").join(labels, "org_code").join(before, "org_code", "left")
    known = F.col("pct_within_4hrs").isNotNull()
    share = F.when(known, fraction_digits(F.col("attendances") - F.col("over_4hrs"), F.col("attendances")))
    by_share = Window.partitionBy("current_parent_org").orderBy(F.col("share").desc_nulls_last())
    return rows.withColumn("share", share).select(
        "org_code", "period_date", "Org", "current_parent_org", "pct_within_4hrs", "pct_year_before",
        (F.col("pct_within_4hrs") - F.col("pct_year_before")).alias("change_points"),
        F.when(known, F.rank().over(by_share)).cast("int").alias("region_rank"))


def fiscal_year_report(resolved: DataFrame, active: DataFrame, dim: DataFrame) -> DataFrame:
    """Annual and quarterly statistics per current region and for all together.

    ``active`` has the codes of organisations that ever had attendances. The change compares only months that
    also have rows a year earlier. Everything past the first aggregate has a row per region and month.
    """
    sums = {"attendances": ACTIVITY_MEASURES, "over_4hrs": OVER_4HRS, "emergency_admissions": ADMISSION_MEASURES,
            "waited_over_12hrs": LONG_WAITS[1:]}
    # Summed first, so that a shuffle moves four figures of each row and not every measure.
    summed = resolved.select("org_code", "period_date", *[filled_sum(c).alias(n) for n, c in sums.items()])
    regional = (summed.join(active, "org_code", "left_semi").join(dim.select("org_code", "current_parent_org"), "org_code")
                .groupBy("current_parent_org", "period_date").agg(*[F.sum(n).alias(n) for n in sums]))
    total = regional.groupBy(F.lit(None).cast("string").alias("current_parent_org"), "period_date").agg(
        *[F.sum(n).alias(n) for n in sums])
    monthly = regional.unionByName(total)
    earlier = monthly.select(F.col("current_parent_org").alias("region"), F.add_months("period_date", 12).alias("month"),
                             F.col("attendances").alias("earlier"))
    compared = monthly.join(earlier, F.col("current_parent_org").eqNullSafe(F.col("region"))
                            & (F.col("period_date") == F.col("month")), "left")
    start = F.add_months("period_date", -3)
    spans = compared.select("*", F.year(start).alias("fiscal_year"),
                            F.explode(F.array(F.quarter(start), F.lit(None).cast("int"))).alias("quarter"))
    like = F.sum(F.when(F.col("earlier").isNotNull(), F.col("attendances")))
    grouped = spans.groupBy("fiscal_year", "quarter", "current_parent_org").agg(
        F.count_distinct("period_date").cast("int").alias("months"), *[F.sum(n).alias(n) for n in sums],
        percentage(like - F.sum("earlier"), F.sum("earlier")).alias("attendances_change_pct"))
    return grouped.select("fiscal_year", "quarter", "current_parent_org", "months", "attendances", "over_4hrs",
                          percentage(F.col("attendances") - F.col("over_4hrs"), F.col("attendances")).alias("pct_within_4hrs"),
                          "emergency_admissions", "waited_over_12hrs", "attendances_change_pct")


def performance_change_drivers(resolved: DataFrame) -> DataFrame:
    """How much each organisation moved national four-hour performance within a year.

    Its own change counts by its mean share of attendances, its change of share by how far it
    lies from the national mean. All points add up to the national change.
    """
    latest = resolved.select(F.max("period_date")).scalar()
    months = resolved.withColumn("now", F.when(F.col("period_date") == latest, 1).when(
        F.col("period_date") == F.add_months(latest, -12), 0)).where("now is not null")
    counted = months.select("org_code", "now", filled_sum(ACTIVITY_MEASURES).alias("a"), filled_sum(OVER_4HRS).alias("b")).where("a > 0")
    per_org = counted.groupBy("org_code").agg(*[F.sum(F.when(F.col("now") == i, F.col(c))).alias(f"{c}{i}")
                                                for i in (0, 1) for c in ("a", "b")])
    totals = per_org.select(F.struct(*[F.sum(f"{c}{i}").alias(f"{c}{i}") for i in (0, 1) for c in ("a", "b")])).scalar()
    rows = per_org.withColumn("t", totals).where("t.a0 > 0 and t.a1 > 0")
    p = [(F.col(f"a{i}") - F.col(f"b{i}")) / F.col(f"a{i}") for i in (0, 1)]
    w = [F.col(f"a{i}") / F.col(f"t.a{i}") for i in (0, 1)]
    mean = sum(((F.col(f"t.a{i}") - F.col(f"t.b{i}")) / F.col(f"t.a{i}") for i in (0, 1)), F.lit(0.0)) / 2
    own = F.when(F.col("a0").isNull() | F.col("a1").isNull(), 0.0).otherwise(100 * (p[1] - p[0]) * (w[0] + w[1]) / 2)
    mix = (F.when(F.col("a0").isNull(), 100 * w[1] * (p[1] - mean)).when(F.col("a1").isNull(), -100 * w[0] * (p[0] - mean))
           .otherwise(100 * (w[1] - w[0]) * ((p[0] + p[1]) / 2 - mean)))
    return rows.select("org_code", (100 * p[0]).alias("pct_before"), (100 * p[1]).alias("pct_now"),
                       own.alias("own_points"), mix.alias("mix_points"))


def missing_months(staged: DataFrame) -> DataFrame:
    """Months that an organisation left out, though a collection that knows it before and after has rows for them."""
    held = staged.select("domain", "org_code", "period_date").distinct()
    months = held.groupBy("domain").agg(F.collect_set("period_date").alias("months"))
    spans = held.groupBy("domain", "org_code").agg(F.min("period_date").alias("first"), F.max("period_date").alias("last"),
                                                   F.collect_set("period_date").alias("own"))
    within = F.filter(F.array_except("months", "own"), lambda m: (m > F.col("first")) & (m < F.col("last")))
    return (spans.join(months, "domain").select("org_code", F.explode(within).alias("period_date")).distinct()
            .join(held, ["org_code", "period_date"], "left_anti"))


def submission_audit(staged: DataFrame, resolved: DataFrame) -> DataFrame:
    """Months left out, parts greater than their whole, and attendances far from an organisation's usual level.

    ``staged`` is staging with each row's domain. A level is usual if it is within three times the median of
    the organisation's 12 rows before, and only judged where there are that many.
    """
    key = ["org_code", "period_date"]
    missing = missing_months(staged).select(*key, F.lit("missing").alias("problem"), F.lit("all").alias("measure"),
                                            F.lit(None).cast("long").alias("value"), F.lit(None).cast("double").alias("expected"))
    parts = [(over, F.col(over), F.col(seen)) for _, _, seen, over in ATTENDANCE_CELLS]
    for kind, admitted in ADMISSIONS_BY_TYPE.items():
        unplanned, booked = [seen for t, _, seen, _ in ATTENDANCE_CELLS if t == kind]
        parts.append((admitted, F.col(admitted), F.col(unplanned) + F.coalesce(F.col(booked), F.lit(0))))
    parts.append(("long_waits", F.col(LONG_WAITS[0]) + F.col(LONG_WAITS[1]), reduce(Column.__add__, map(F.col, ADMISSION_MEASURES))))
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), part.cast("long").alias("value"),
                               whole.cast("double").alias("expected")) for name, part, whole in parts])
    excess = resolved.select(*key, F.lit("excess").alias("problem"),
                             F.inline(F.filter(cells, lambda c: c["value"] > c["expected"])))
    before = Window.partitionBy("org_code").orderBy("period_date").rowsBetween(-USUAL_MONTHS, -1)
    levels = resolved.select(*key, activity_total().cast("long").alias("value")).withColumn(
        "usual", F.sort_array(F.collect_list("value").over(before))).where(F.size("usual") == USUAL_MONTHS)
    middle = (F.col("usual")[USUAL_MONTHS // 2 - 1] + F.col("usual")[USUAL_MONTHS // 2]) / 2
    outlier = levels.select(*key, F.lit("outlier").alias("problem"), F.lit("attendances").alias("measure"), "value",
                            middle.alias("expected")).where("value > 3 * expected or 3 * value < expected")
    return missing.unionByName(excess).unionByName(outlier)


def trust_peers(resolved: DataFrame, k: int = 10) -> DataFrame:
    """For each organisation the ``k`` most like it in size and kind of work over the last 12 months.

    Size is the logarithm of attendances; the kind of work is what shares of them are type 1,
    type 2 and booked, and how many admissions come from each. Each counts in standard deviations.
    """
    last = resolved.select(F.max("period_date")).scalar()
    year = resolved.where(F.col("period_date") > F.add_months(last, -12))
    seen = {kind: [s for t, _, s, _ in ATTENDANCE_CELLS if t == kind] for kind in ADMISSIONS_BY_TYPE}
    booked = [s for _, state, s, _ in ATTENDANCE_CELLS if state == "booked"]
    sums = {"attendances": ACTIVITY_MEASURES, "over_4hrs": OVER_4HRS, "type_1": seen["Type 1"], "type_2": seen["Type 2"],
            "booked": booked, "admissions": ADMISSION_MEASURES}
    orgs = year.groupBy("org_code").agg(*[F.sum(filled_sum(c)).alias(n) for n, c in sums.items()]).where("attendances > 0")
    features = [F.log("attendances"), *[F.col(c) / F.col("attendances") for c in ("type_1", "type_2", "booked", "admissions")]]
    spread = orgs.select(F.array(*[F.when(F.min(f) < F.max(f), F.stddev_pop(f)) for f in features])).scalar()
    measured = orgs.withColumn("spread", spread).select(
        "org_code", percentage(F.col("attendances") - F.col("over_4hrs"), F.col("attendances")).alias("pct"),
        # A feature that is the same everywhere tells nobody apart.
        F.array(*[F.coalesce(f / F.col("spread")[i], F.lit(0.0)) for i, f in enumerate(features)]).alias("coordinates"))
    near = nearest_neighbors(measured, k, key="org_code")
    own = measured.select(F.col("org_code").alias("key"), F.col("pct").alias("pct_within_4hrs"))
    peer = measured.select(F.col("org_code").alias("neighbor"), F.col("pct").alias("peer_pct_within_4hrs"))
    return near.join(own, "key").join(peer, "neighbor").select(
        F.col("key").alias("org_code"), F.col("rank").cast("int").alias("peer_rank"), F.col("neighbor").alias("peer_code"),
        "distance", "pct_within_4hrs", "peer_pct_within_4hrs")
