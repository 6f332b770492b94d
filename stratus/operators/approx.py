"""Approximate statistics whose cost does not grow with the number of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of 1/ACCURACY: at most one position per 10,000 rows.
ACCURACY = 10_000


def quartiles_by(df: DataFrame, value: str, group: str, accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate 25th, 50th and 75th percentiles per group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, merged
    map-side, so a group holding a large share of the rows is summarised in
    parallel instead of being sorted in one task.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select(group, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
