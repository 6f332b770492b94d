"""Rank test across groups, with ranks over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.stats import chi_square_p_value
from stratus.sources.storage import saved


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis test of ``value`` across the levels of ``group``; one row.

    Equal values of a group are counted first. The counts are dealt in ranges of the value,
    each range ranks its own, and the totals of the ranges before it make the ranks global,
    so no task sees more than its range. Equal values share their mean rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value"), F.col(group).alias("group")).agg(
        F.count("*").alias("n")
    )
    ranged = saved(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-ranges")
    sizes = ranged.groupBy("range").agg(F.sum("n").alias("size"))
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    up_to = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ties = F.sum("n").over(Window.partitionBy("range", "value")).cast("double")
    ranked = ranged.withColumns({"up_to": up_to, "ties": ties}).join(F.broadcast(sizes), "range")
    rank = F.col("before") + F.col("up_to") - (F.col("ties") - 1) / 2
    groups = saved(ranked.groupBy("group").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * rank).alias("rank_sum"),
        F.sum(F.col("n") * (F.col("ties") ** 2 - 1)).alias("tied"),
    ), "rank-sums")
    total = groups.agg(F.sum("n")).first()[0] or 0
    # Deviations from the mean rank instead of the difference of two large sums.
    spread = F.sum(F.col("n") * (F.col("rank_sum") / F.col("n") - (total + 1) / 2) ** 2)
    tied = F.sum("tied") / max(float(total) ** 3 - total, 1.0)
    result = groups.agg(
        F.lit(total).cast("long").alias("n_rows"), F.count("*").alias("n_groups"), spread.alias("spread"), tied.alias("tied")
    )
    valid = (F.col("n_groups") >= 2) & (F.col("tied") < 1)
    h = 12 / max(total * (total + 1.0), 1.0) * F.col("spread") / (1 - F.col("tied"))
    return result.select(
        "n_rows", "n_groups", F.when(valid, h).alias("h_statistic"), (F.col("n_groups") - 1).alias("df")
    ).withColumn("p_value", F.when(F.col("h_statistic").isNotNull(), chi_square_p_value(F.col("h_statistic"), F.col("df"))))
