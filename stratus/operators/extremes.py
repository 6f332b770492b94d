"""Rainfall to expect once in so many years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rain above this many millimetres a day is heavy and enters the fit.
THRESHOLD = 10.0
LEAST_EVENTS = 10
DAYS_A_YEAR = 365.25


def _summed(values: str, term) -> Column:
    return F.aggregate(F.transform(values, term), F.lit(0.0), lambda sum, x: sum + x)


def rain_return_levels(gold: DataFrame) -> DataFrame:
    """Per city, a generalised Pareto distribution of heavy rain by L-moments and the daily
    rainfall reached once in 10 and in 50 years on average:
    ``(city, n_days, n_events, shape, scale, level_10y_mm, level_50y_mm)``.

    A city brings at most one value per day. With fewer than ten heavy days, or with equal
    ones only, there is no fit.
    """
    heavy = F.when(F.col("is_heavy_rain") == 1, F.col("precipitation_mm") - THRESHOLD)
    cities = gold.where("date is not null and precipitation_mm is not null").groupBy("city").agg(
        F.count("*").alias("n_days"), F.sort_array(F.collect_list(heavy)).alias("excesses")
    )
    n = F.size("excesses")
    varied = (n >= LEAST_EVENTS) & (F.array_min("excesses") < F.array_max("excesses"))
    mean = _summed("excesses", lambda x: x) / n
    later = _summed("excesses", lambda x, place: place * x) / (n - 1) / n
    fitted = cities.select(
        "city", "n_days", n.cast("long").alias("n_events"), F.when(varied, mean).alias("l1"), F.when(varied, 2 * later - mean).alias("l2")
    )
    fitted = fitted.withColumn("shape", F.col("l1") / F.col("l2") - 2).withColumn("scale", (1 + F.col("shape")) * F.col("l1"))

    def level(years: int) -> Column:
        events = F.log(years * DAYS_A_YEAR * F.col("n_events") / F.col("n_days"))
        shape, scale = F.col("shape"), F.col("scale")
        return THRESHOLD + scale * F.when(shape == 0, events).otherwise(-F.expm1(-shape * events) / shape)

    return fitted.select(
        "city", "n_days", "n_events", "shape", "scale", level(10).alias("level_10y_mm"), level(50).alias("level_50y_mm")
    )
