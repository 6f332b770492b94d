"""Threshold indicators of a city-day.

Each indicator is 1 when its condition holds and 0 otherwise, a missing input
included: a comparison with NULL is not true, so the flag is 0 and never NULL.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (indicator, measure column, comparison, threshold) -- the weather thresholds.
FLAG_RULES = (
    ("is_cold_day", "temp_min_celsius", "<", 0.0),
    ("is_hot_day", "temp_max_celsius", ">", 20.0),
    ("is_freezing", "temp_min_celsius", "<=", -10.0),
    ("extreme_temp_range", "temp_range_celsius", ">", 15.0),
    ("is_rainy_day", "precipitation_mm", ">", 0.0),
    ("is_wet_day", "precipitation_mm", ">", 5.0),
    ("is_heavy_rain", "precipitation_mm", ">", 10.0),
    ("is_windy_day", "wind_speed_max_kmh", ">", 30.0),
)

_OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` is true, 0 where it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def add_flags(df: DataFrame, rules=FLAG_RULES) -> DataFrame:
    """Adds every indicator in one projection. Thresholds are double literals, so the
    comparison stays in doubles (16.1 - 1.1 > 15 holds, as the unrounded range does)."""
    return df.withColumns(
        {name: flag(_OPS[op](F.col(column), F.lit(float(threshold)))) for name, column, op, threshold in rules}
    )
