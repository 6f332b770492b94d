"""Every version of a place-day, with the time it was valid.

A file's rows become known when the file lands. The version of a place-day at some time is
the row of the greatest file landed by then, so a row is a version if no greater file had
landed before it. Rows that never were the newest are not needed later either: whatever else
lands, the greater file that hid them still does. The versions alone are thus enough to go
on from, in any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import MEASURES

KEYS = ("date", "city")
VERSION_COLUMNS = (*KEYS, "source_file", *MEASURES, "valid_from", "valid_to")


def versions(rows: DataFrame) -> DataFrame:
    """The versions among ``rows`` (keys, ``source_file``, measures and ``valid_from``, when
    the file landed), each valid until the next one.

    Of files landing at one instant the greatest counts, of equal dates in one file the row
    with the greatest measures. A NULL date is one key per city. Copies of a file that land
    later change nothing.
    """
    order = [F.asc("valid_from"), *(F.desc_nulls_last(c) for c in ("source_file", *MEASURES))]
    landed = Window.partitionBy(*KEYS).orderBy(*order)
    before = F.max("source_file").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    newest = rows.withColumn("before", before).where("before is null or source_file > before")
    following = F.lead("valid_from").over(Window.partitionBy(*KEYS).orderBy("valid_from"))
    return newest.withColumn("valid_to", following).select(*VERSION_COLUMNS)


def valid_at(time: Column) -> Column:
    """Whether a version was valid at ``time``, which may differ from row to row."""
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))


def as_known_that_evening(history: DataFrame) -> DataFrame:
    """Training rows for a forecast of the next day's minimum, one per place and day.

    The measures, and the previous day's minimum, are those known at the end of the day; the
    label is the next day's minimum as known now. Days without a version by then, or without
    a label, have no row. Each version goes to the days it serves, so that one shuffle brings
    the three together.
    """

    def midnight(days: int) -> Column:
        return F.date_add("date", days).cast("timestamp_ntz")

    values = F.struct(*MEASURES)
    roles = F.array(
        F.struct(F.col("date").alias("day"), F.when(valid_at(midnight(1)), values).alias("known"),
                 F.lit(None).cast("double").alias("previous"), F.lit(None).cast("double").alias("label")),
        F.struct(F.date_add("date", 1).alias("day"), F.lit(None).alias("known"),
                 F.when(valid_at(midnight(2)), F.col("temp_min_celsius")).alias("previous"), F.lit(None).alias("label")),
        F.struct(F.date_sub("date", 1).alias("day"), F.lit(None).alias("known"), F.lit(None).alias("previous"),
                 F.when(F.col("valid_to").isNull(), F.col("temp_min_celsius")).alias("label")),
    )
    served = history.where("date is not null").select("city", F.inline(roles))
    served = served.where("known is not null or previous is not null or label is not null")
    # At most one version is valid at a time, so each maximum has a single value.
    days = served.groupBy("city", "day").agg(*(F.max(c).alias(c) for c in ("known", "previous", "label")))
    return days.where("known is not null and label is not null").select(
        "city", F.col("day").alias("date"), "known.*",
        F.col("previous").alias("previous_min_celsius"), F.col("label").alias("label_min_celsius"),
    )
