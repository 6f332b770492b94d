"""Summaries of the city-day table. All are built-in aggregates with partial
(map-side) aggregation, so only one small row per group and map task shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import FLAG_COLUMNS
from stratus.functions.stats import percent_label


def _sum_or_zero(c: str) -> Column:
    """A sum that skips NULLs and is 0.0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def _count_flag(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def daily_summary(gold: DataFrame) -> DataFrame:
    """Per non-NULL date across cities: mean temperatures, total precipitation, peak
    wind, and whether any city was rainy or cold."""
    return (
        gold.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.avg("temp_max_celsius").alias("avg_temp_max_celsius"),
            F.avg("temp_min_celsius").alias("avg_temp_min_celsius"),
            _sum_or_zero("precipitation_mm").alias("total_precipitation_mm"),
            F.max("wind_speed_max_kmh").alias("max_wind_speed_kmh"),
            F.max("is_rainy_day").cast("int").alias("any_city_rainy"),
            F.max("is_cold_day").cast("int").alias("any_city_cold"),
        )
    )


def city_summary(gold: DataFrame) -> DataFrame:
    """Per city: span, mean temperatures, total precipitation, peak wind and
    indicator counts. NULL-date rows count as days but not toward the span."""
    return (
        gold.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("temp_max_celsius").alias("avg_temp_max_celsius"),
            F.avg("temp_min_celsius").alias("avg_temp_min_celsius"),
            _sum_or_zero("precipitation_mm").alias("total_precipitation_mm"),
            F.max("wind_speed_max_kmh").alias("max_wind_speed_kmh"),
            _count_flag("is_cold_day").alias("cold_days"),
            _count_flag("is_rainy_day").alias("rainy_days"),
        )
        .withColumn("cold_rate", F.col("cold_days") / F.col("n_days"))
    )


def summary_with_flags(gold: DataFrame, summary: DataFrame) -> DataFrame:
    """Every city-day next to its city's summary, with the minimum's anomaly.

    The summary has one row per city; the join lets adaptive execution broadcast it
    when its measured size is small and fall back to a shuffle join otherwise.
    """
    s = summary.select(
        "city",
        F.col("avg_temp_min_celsius").alias("city_avg_temp_min_celsius"),
        F.col("cold_rate").alias("city_cold_rate"),
    )
    return (
        gold.select("date", "city", "temp_min_celsius", "is_cold_day")
        .join(s, on="city", how="left")
        .select(
            "date",
            "city",
            "temp_min_celsius",
            "is_cold_day",
            "city_avg_temp_min_celsius",
            "city_cold_rate",
            (F.col("temp_min_celsius") - F.col("city_avg_temp_min_celsius")).alias("min_temp_anomaly"),
        )
    )


def monthly_city_climate(gold: DataFrame) -> DataFrame:
    """Per (month, city), per month across cities (city NULL) and overall (both NULL)."""
    return (
        gold.where(F.col("date").isNotNull())
        .withColumn("month", F.trunc("date", "month"))
        .rollup("month", "city")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("temp_max_celsius").alias("avg_temp_max_celsius"),
            F.avg("temp_min_celsius").alias("avg_temp_min_celsius"),
            _sum_or_zero("precipitation_mm").alias("total_precipitation_mm"),
            F.max("wind_speed_max_kmh").alias("max_wind_speed_kmh"),
            _count_flag("is_cold_day").alias("cold_days"),
            _count_flag("is_hot_day").alias("hot_days"),
            _count_flag("is_rainy_day").alias("rainy_days"),
            _count_flag("is_windy_day").alias("windy_days"),
        )
    )


PREVALENCE_INDICATORS = (*FLAG_COLUMNS, "is_weekend")


def flag_prevalence(gold: DataFrame, indicators=PREVALENCE_INDICATORS) -> DataFrame:
    """One row per indicator: flagged city-days, total, rate and rounded percentage.
    A single aggregation pass computes every count; ``stack`` turns it into rows."""
    sums = gold.agg(
        F.count(F.lit(1)).alias("_total"), *[_count_flag(c).alias(c) for c in indicators]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in indicators)
    rows = sums.select(
        F.col("_total").alias("total"),
        F.expr(f"stack({len(indicators)}, {pairs}) as (indicator, flagged)"),
    )
    rate = F.try_divide(F.col("flagged"), F.col("total"))
    return rows.select(
        "indicator",
        F.col("flagged").cast("long").alias("flagged"),
        F.col("total").cast("long").alias("total"),
        rate.alias("rate"),
        percent_label(rate).alias("percent"),
    )


def distinct_cities(gold: DataFrame) -> DataFrame:
    """Cities of the city-day table with their first day and their position in the order
    of first appearance: by first day (NULL last), then by name.

    Cities are ranked within their first day; the number of cities that appeared on
    earlier days, one small row per day, is added."""
    cities = gold.groupBy("city").agg(F.min("date").alias("first_date"))
    day = F.coalesce("first_date", F.lit("9999-12-31").cast("date"))
    ranked = cities.withColumn("_day", day).withColumn(
        "_place", F.row_number().over(Window.partitionBy("_day").orderBy("city"))
    )
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = ranked.groupBy("_day").agg(F.count("*").alias("_n"))
    days = days.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return ranked.join(days, "_day").select(
        "city", "first_date", (F.col("_before") + F.col("_place")).cast("long").alias("position")
    )


def run_report(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The run's figures in one row: rows before and after deduplication, date range,
    city count, and counts and rates of cold, rainy, weekend and extreme-range days."""
    rows_before = silver.select(F.count(F.lit(1))).scalar()
    g = gold.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("city").alias("n_cities"),
        _count_flag("is_cold_day").alias("cold_days"),
        _count_flag("is_rainy_day").alias("rainy_days"),
        _count_flag("is_weekend").alias("weekend_days"),
        _count_flag("extreme_temp_range").alias("extreme_range_days"),
    )

    def pct(c: str) -> Column:
        return percent_label(F.try_divide(F.col(c), F.col("rows_after")))

    return g.select(
        rows_before.cast("long").alias("rows_before"),
        F.col("rows_after").cast("long").alias("rows_after"),
        "first_date",
        "last_date",
        F.col("n_cities").cast("long").alias("n_cities"),
        "cold_days",
        "rainy_days",
        "weekend_days",
        "extreme_range_days",
        pct("cold_days").alias("cold_pct"),
        pct("rainy_days").alias("rainy_pct"),
        pct("weekend_days").alias("weekend_pct"),
    )


def compare_channels(snapshot_gold: DataFrame, feed_gold: DataFrame) -> DataFrame:
    """Per city, the days that two city-day tables hold and share, and the mean and root
    mean square of their temperature differences (first minus second) on shared days."""
    measures = {"min_temp": "temp_min_celsius", "max_temp": "temp_max_celsius"}
    sides = [
        t.where("date is not null").select("city", "date", *(F.col(c).alias(f"{name}_{side}") for name, c in measures.items()),
                                           F.lit(1).alias(side))
        for side, t in (("first", snapshot_gold), ("second", feed_gold))
    ]
    errors = []
    for name in measures:
        difference = F.col(f"{name}_first") - F.col(f"{name}_second")
        errors += [F.avg(difference).alias(f"{name}_bias"), F.sqrt(F.avg(difference * difference)).alias(f"{name}_rmse")]
    return sides[0].join(sides[1], ["city", "date"], "full").groupBy("city").agg(
        F.count("first").alias("snapshot_days"), F.count("second").alias("feed_days"),
        F.count(F.col("first") + F.col("second")).alias("shared_days"), *errors,
    )
