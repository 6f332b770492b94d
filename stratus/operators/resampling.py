"""Confidence intervals that allow for dependence between neighbouring days."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With so many resamples the limits of an interval vary by about 1 % of its width.
RESAMPLES = 4000
LEAST_WEEKS = 20


def effect_interval(weeks: np.ndarray, rng: np.random.Generator) -> tuple[float, float]:
    """95 % interval of the weekend effect when whole ``weeks`` (rows: weekend sum and number
    of days, weekday sum and number) are drawn with replacement."""
    times = rng.multinomial(len(weeks), np.full(len(weeks), 1 / len(weeks)), size=RESAMPLES)
    weekend, n_weekend, weekday, n_weekday = (times @ weeks).T
    both = (n_weekend > 0) & (n_weekday > 0)
    low, high = np.quantile(weekend[both] / n_weekend[both] - weekday[both] / n_weekday[both], [0.025, 0.975])
    return float(low), float(high)


def weekend_effects(gold: DataFrame, seed: int = 1) -> DataFrame:
    """Per city, how much warmer its nights are at weekends, with a 95 % interval:
    ``(city, n_weeks, effect_celsius, ci_low, ci_high)``.

    Weather carries over from day to day, so whole weeks are resampled. Each week is reduced
    to its sums first, exact decimals that do not depend on the order of rows; a city then
    has one row per week. Each city draws from its own generator, seeded by its name.
    Warmth carried over from one week to the next makes the intervals somewhat too wide.
    """
    dated = gold.where("date is not null and temp_min_celsius is not null")
    minimum, weekend = F.col("temp_min_celsius").cast("decimal(18,9)"), F.col("is_weekend") == 1
    parts = {"weekend": weekend, "weekday": ~weekend}
    sums = [
        column.cast("double").alias(name)
        for kind, days in parts.items()
        for name, column in (
            (kind, F.coalesce(F.sum(F.when(days, minimum)), F.lit(0))), (f"n_{kind}", F.count_if(days)),
        )
    ]
    weeks = dated.groupBy("city", F.date_trunc("week", "date").alias("week")).agg(*sums)
    names = ("weekend", "n_weekend", "weekday", "n_weekday")
    cities = weeks.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("week", F.array(*names).alias("sums")))).alias("weeks"))

    def total(place: int):
        return F.aggregate("weeks", F.lit(0.0), lambda sum, week: sum + week["sums"][place])

    @F.pandas_udf("ci_low double, ci_high double")
    def interval(cities: pd.Series, weeks: pd.Series) -> pd.DataFrame:
        rows = [
            effect_interval(np.array(own.tolist()), np.random.default_rng([seed, zlib.crc32(city.encode())]))
            for city, own in zip(cities, weeks)
        ]
        return pd.DataFrame(rows, columns=["ci_low", "ci_high"])

    effect = F.try_divide(total(0), total(1)) - F.try_divide(total(2), total(3))
    effects = cities.select("city", F.size("weeks").cast("long").alias("n_weeks"), effect.alias("effect_celsius"), "weeks.sums")
    enough = (F.col("n_weeks") >= LEAST_WEEKS) & F.col("effect_celsius").isNotNull()
    known = effects.where(enough).withColumn("ci", interval("city", "sums"))
    unknown = effects.where(~enough).withColumn("ci", F.lit(None).cast("struct<ci_low:double,ci_high:double>"))
    return known.unionByName(unknown).select("city", "n_weeks", "effect_celsius", "ci.*")
