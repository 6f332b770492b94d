"""Hypothesis tests reduced to aggregates.

Spark reduces the full table to a few statistics per group with partial
aggregation; the test statistics and p-values are column expressions over that
small result, so nothing is collected to the driver. Rows with a NULL in a tested
column are left out by the callers' filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.stats import chi_square_p_value, f_upper_tail, t_two_sided_p_value


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA of ``value`` across the levels of ``group``; one row.

    Per-group count, mean and population variance come from one aggregation; the
    grand mean is a scalar subquery over those groups, so the between-group sum of
    squares is computed from deviations rather than by subtracting large sums.
    """
    groups = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.var_pop(value).alias("v"))
    )
    grand_mean = groups.select(F.sum(F.col("n") * F.col("m")) / F.sum("n")).scalar()
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_groups"),
        F.sum(F.col("n") * F.pow(F.col("m") - grand_mean, 2)).alias("ss_between"),
        F.sum(F.col("n") * F.col("v")).alias("ss_within"),
    )
    df1 = F.col("n_groups") - 1
    df2 = F.col("n_rows") - F.col("n_groups")
    valid = (F.col("df_between") >= 1) & (F.col("df_within") >= 1) & (F.col("ss_within") > 0)
    f_stat = (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within"))
    out = totals.select("n_rows", "n_groups", "ss_between", "ss_within",
                        df1.alias("df_between"), df2.alias("df_within"))
    out = out.withColumn("f_statistic", F.when(valid, f_stat))
    return out.withColumn(
        "p_value", F.when(valid, f_upper_tail(F.col("f_statistic"), F.col("df_between"), F.col("df_within")))
    )


def _chi_square_2x2(n00: Column, n01: Column, n10: Column, n11: Column) -> tuple[Column, Column]:
    """Pearson chi-square (no continuity correction) and df of a 2x2 table whose
    rows and columns are the levels that occur; df 0 gives a NULL statistic."""
    n = n00 + n01 + n10 + n11
    r0, r1 = n00 + n01, n10 + n11
    c0, c1 = n00 + n10, n01 + n11
    rows = F.when(r0 > 0, 1).otherwise(0) + F.when(r1 > 0, 1).otherwise(0)
    cols = F.when(c0 > 0, 1).otherwise(0) + F.when(c1 > 0, 1).otherwise(0)
    df = ((rows - 1) * (cols - 1)).cast("long")

    def term(o: Column, r: Column, c: Column) -> Column:
        e = F.try_divide(r.cast("double") * c.cast("double"), n.cast("double"))
        return F.when(e > 0, F.pow(o.cast("double") - e, 2) / e).otherwise(F.lit(0.0))

    chi = term(n00, r0, c0) + term(n01, r0, c1) + term(n10, r1, c0) + term(n11, r1, c1)
    return F.when(df > 0, chi), df


def _cells(a: str, b: str) -> list[Column]:
    def cell(i: int, j: int) -> Column:
        return F.count_if((F.col(a) == i) & (F.col(b) == j)).cast("long").alias(f"n_{i}{j}")

    return [cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1)]


def _with_chi_square(counts: DataFrame) -> DataFrame:
    chi, df = _chi_square_2x2(F.col("n_00"), F.col("n_01"), F.col("n_10"), F.col("n_11"))
    out = counts.withColumn("chi_square", chi).withColumn("df", df)
    return out.withColumn("p_value", F.when(F.col("df") > 0, chi_square_p_value(F.col("chi_square"), F.col("df"))))


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of two 0/1 columns over all rows; counts by (a, b)."""
    counts = df.agg(F.count(F.lit(1)).cast("long").alias("n"), *_cells(a, b))
    return _with_chi_square(counts)


def chi_square_independence_by(df: DataFrame, a: str, b: str, group: str) -> DataFrame:
    """The same test separately for every level of ``group``."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n"), *_cells(a, b))
    return _with_chi_square(counts)


def rate_by_group_test(df: DataFrame, flag: str, group: str) -> DataFrame:
    """Share of rows flagged per group, with the chi-square test of independence
    between group and flag over the (group, flag) table.

    Column totals and the statistic come from one scalar subquery over the
    per-group counts, so the same statistic lands on every row without a cross
    join or a single-partition window.
    """
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.count_if(F.col(flag) == 1).cast("long").alias("cold_days"),
    )
    totals = per_group.select(
        F.struct(
            F.sum("n_days").cast("double").alias("n"),
            F.sum("cold_days").cast("double").alias("c"),
            F.count(F.lit(1)).alias("k"),
        )
    ).scalar()
    n_all, c_all, k = totals["n"], totals["c"], totals["k"]
    levels = F.when(c_all > 0, 1).otherwise(0) + F.when(n_all - c_all > 0, 1).otherwise(0)
    # Both cells of a group miss their expected counts by the same number of rows.
    miss = F.pow(F.col("cold_days") * n_all - F.col("n_days") * c_all, 2) / F.col("n_days")
    chi_all = per_group.select(F.sum(miss) / F.nullif(F.max(c_all * (n_all - c_all)), F.lit(0.0))).scalar()
    df_all = ((k - 1) * (levels - 1)).cast("long")
    return per_group.select(
        group,
        "n_days",
        "cold_days",
        (F.col("cold_days") / F.col("n_days")).alias("cold_rate"),
        F.when(df_all > 0, chi_all).alias("chi_square"),
        df_all.alias("df"),
        F.when(df_all > 0, chi_square_p_value(chi_all, df_all)).alias("p_value"),
    )


def _two_group_moments(flag: str, value: str) -> list[Column]:
    g1 = F.col(flag) == 0
    g2 = F.col(flag) == 1
    return [
        F.count_if(g1).cast("long").alias("n_weekday"),
        F.count_if(g2).cast("long").alias("n_weekend"),
        F.avg(F.when(g1, F.col(value))).alias("mean_weekday"),
        F.avg(F.when(g2, F.col(value))).alias("mean_weekend"),
        F.var_samp(F.when(g1, F.col(value))).alias("_v1"),
        F.var_samp(F.when(g2, F.col(value))).alias("_v2"),
    ]


def _welch(moments: DataFrame) -> DataFrame:
    n1, n2 = F.col("n_weekday"), F.col("n_weekend")
    a = F.col("_v1") / n1
    b = F.col("_v2") / n2
    valid = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = (F.col("mean_weekday") - F.col("mean_weekend")) / F.sqrt(a + b)
    dof = F.pow(a + b, 2) / (F.pow(a, 2) / (n1 - 1) + F.pow(b, 2) / (n2 - 1))
    out = moments.withColumn("t_statistic", F.when(valid, t)).withColumn("df", F.when(valid, dof))
    return out.withColumn(
        "p_value", F.when(valid, t_two_sided_p_value(F.col("t_statistic"), F.col("df")))
    ).drop("_v1", "_v2")


def welch_t_test(df: DataFrame, value: str, flag: str) -> DataFrame:
    """Welch two-sample t-test of ``value`` between ``flag`` 0 and 1; one row."""
    rows = df.where(F.col(value).isNotNull())
    return _welch(rows.agg(*_two_group_moments(flag, value)))


def welch_t_test_by(df: DataFrame, value: str, flag: str, group: str) -> DataFrame:
    rows = df.where(F.col(value).isNotNull())
    return _welch(rows.groupBy(group).agg(*_two_group_moments(flag, value)))


def pooled_t_test(df: DataFrame, value: str, flag: str) -> DataFrame:
    """Student's two-sample t-test with pooled variance; one row."""
    rows = df.where(F.col(value).isNotNull())
    m = rows.agg(*_two_group_moments(flag, value))
    n1, n2 = F.col("n_weekday"), F.col("n_weekend")
    dof = n1 + n2 - 2
    s2 = F.try_divide(
        (n1 - 1) * F.coalesce(F.col("_v1"), F.lit(0.0)) + (n2 - 1) * F.coalesce(F.col("_v2"), F.lit(0.0)), dof
    )
    valid = (dof >= 1) & (s2 > 0) & (n1 >= 1) & (n2 >= 1)
    t = (F.col("mean_weekday") - F.col("mean_weekend")) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    out = m.withColumn("t_statistic", F.when(valid, t)).withColumn("df", dof.cast("long"))
    return out.withColumn(
        "p_value", F.when(valid, t_two_sided_p_value(F.col("t_statistic"), F.col("df")))
    ).drop("_v1", "_v2")
