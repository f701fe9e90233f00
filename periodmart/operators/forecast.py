"""Monthly forecast with confidence bounds: linear trend plus month-of-year effects.

The model is y = s[month of year] + b * t, fitted jointly by least squares with
aggregates only: the slope comes from values and month indexes centred within
each calendar month (the fixed-effects estimator), each month's level from its
means, and the bounds from the spread of the residuals. Coefficients enter the
plan as scalar subqueries, so nothing is collected to the driver and the series
is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.session import ensure_checkpoint_dir


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def linear_seasonal_forecast(series: DataFrame, date_col: str, value_col: str, horizon: int = 12,
                             z: float = 1.96) -> DataFrame:
    """Fitted values for the observed months and ``horizon`` forecast months after them.

    Output: (date_col, value_col, forecast, forecast_lower, forecast_upper,
    is_forecast). Observed months keep their actual value; forecast months have a
    NULL actual. Months with a NULL value are ignored when fitting. A calendar
    month never observed takes the overall level.
    """
    obs = series.where(F.col(value_col).isNotNull()).select(
        F.col(date_col).alias("d"), F.col(value_col).cast("double").alias("y"),
        _month_index(F.col(date_col)).cast("double").alias("t"), F.month(date_col).alias("m"))
    # The series is one row per month; checkpointing it (reliably, in the session's
    # checkpoint folder) lets the fit's several passes read it instead of its lineage.
    ensure_checkpoint_dir(series.sparkSession)
    obs = obs.checkpoint(eager=True)

    by_month = obs.groupBy("m").agg(F.avg("y").alias("my_m"), F.avg("t").alias("mt_m"),
                                    F.count(F.lit(1)).alias("n_m"))
    centred = obs.join(by_month, "m").select(
        "d", "y", "t", "m", (F.col("y") - F.col("my_m")).alias("yc"), (F.col("t") - F.col("mt_m")).alias("tc"))
    sums = centred.agg(F.sum(F.col("tc") * F.col("yc")).alias("sty"), F.sum(F.col("tc") * F.col("tc")).alias("stt"),
                       F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("t").alias("mt"),
                       F.max("d").alias("last"), F.count_distinct("m").alias("months"))
    coef = sums.select(F.struct(*sums.columns).alias("c")).scalar()
    slope = F.coalesce(F.try_divide(coef["sty"], coef["stt"]), F.lit(0.0))
    level = F.coalesce(F.col("my_m") - slope * F.col("mt_m"), coef["my"] - slope * coef["mt"])

    fitted_obs = obs.join(by_month, "m", "left").withColumn("fit", level + slope * F.col("t"))
    spread = fitted_obs.agg(F.sqrt(F.try_divide(F.sum(F.pow(F.col("y") - F.col("fit"), 2)),
                                                F.greatest(coef["n"] - coef["months"] - 1, F.lit(1)))))
    sigma = F.coalesce(spread.scalar(), F.lit(0.0))

    future = (sums.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
              .select(F.add_months(coef["last"], F.col("k")).alias("d"))
              .select("d", F.lit(None).cast("double").alias("y"), _month_index(F.col("d")).cast("double").alias("t"),
                      F.month("d").alias("m")))
    points = (obs.withColumn("is_forecast", F.lit(False))
              .unionByName(future.withColumn("is_forecast", F.lit(True))))
    fitted = points.join(by_month, "m", "left").withColumn("fit", level + slope * F.col("t"))
    lever = F.sqrt(F.lit(1.0) + F.coalesce(F.lit(1.0) / F.col("n_m"), F.lit(1.0) / coef["n"])
                   + F.coalesce(F.try_divide(F.pow(F.col("t") - F.coalesce(F.col("mt_m"), coef["mt"]), 2),
                                             coef["stt"]), F.lit(0.0)))
    half = F.lit(z) * sigma * lever
    return fitted.select(
        F.col("d").alias(date_col), F.col("y").cast("bigint").alias(value_col),
        F.col("fit").alias("forecast"), (F.col("fit") - half).alias("forecast_lower"),
        (F.col("fit") + half).alias("forecast_upper"), "is_forecast")
