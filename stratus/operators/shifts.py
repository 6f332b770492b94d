"""Lasting changes of a daily series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 7


def segments(values: np.ndarray, pruned: bool = True) -> list[int]:
    """Where the segments of the cheapest split start.

    The cost is the squared deviation from the segments' means plus, for each further segment,
    twice the variance between neighbouring values times the logarithm of their number. Among
    equal costs fewer segments win. A start that costs more than the best split up to some day
    already is never needed again once a segment fits in after that day; leaving such starts
    out keeps the search nearly linear.
    """
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return [0]
    penalty = np.mean(np.diff(values) ** 2) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    slack = 1e-9 * (1 + squares[-1])
    cost, count, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], needed_until = -penalty, np.full(n + 1, n + LEAST_DAYS)
    for end in range(LEAST_DAYS, n + 1):
        starts = np.arange(end - LEAST_DAYS + 1)
        starts = starts[np.isfinite(cost[starts]) & (needed_until[starts] > end)]
        own = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + own
        near = np.flatnonzero(total <= total.min() + slack)
        best = near[np.argmin(count[starts[near]])]
        cost[end], count[end], start[end] = total[best] + penalty, count[starts[best]] + 1, starts[best]
        if pruned:
            gone = starts[total > cost[end] + slack]
            needed_until[gone] = np.minimum(needed_until[gone], end + LEAST_DAYS)
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def range_shifts(gold: DataFrame) -> DataFrame:
    """Per city, the spans in which its daily temperature range kept one level:
    ``(city, segment_start, segment_end, n_days, mean_range_celsius)``. Missing days are
    skipped; a city's series has at most one value per day."""
    dated = gold.where("date is not null and temp_range_celsius is not null")
    series = dated.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("date", F.col("temp_range_celsius").alias("value")))).alias("days"))

    @F.pandas_udf("array<int>")
    def starts(values: pd.Series) -> pd.Series:
        return values.map(lambda own: segments(np.asarray(own, float)))

    cut = series.withColumn("starts", starts("days.value"))
    ends = F.array_append(F.slice("starts", 2, F.size("starts")), F.size("days"))
    spans = F.arrays_zip("starts", ends.alias("ends"))
    own = cut.select("city", "days", F.explode(spans).alias("span")).select(
        "city", F.slice("days", F.col("span.starts") + 1, F.col("span.ends") - F.col("span.starts")).alias("own")
    )
    mean = F.aggregate("own", F.lit(0.0), lambda sum, day: sum + day["value"]) / F.size("own")
    return own.select(
        "city", F.get("own.date", F.lit(0)).alias("segment_start"), F.element_at("own.date", -1).alias("segment_end"),
        F.size("own").cast("long").alias("n_days"), mean.alias("mean_range_celsius"),
    )
