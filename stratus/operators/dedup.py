"""Keeping the newest version of every place-day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import MEASURES

# After the version, ties are broken on the measures and then the envelope, so the
# kept row never depends on input order.
_TIE_BREAK = (*MEASURES, "latitude", "longitude", "timezone")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("date", "city"),
    version: str = "source_file",
    tie_break: Sequence[str] = _TIE_BREAK,
) -> DataFrame:
    """One whole row per key: the row with the greatest ``version``.

    A newer NULL replaces an older value, and keys seen only in older versions
    survive. NULL keys form one group each (a NULL date is one key per city).
    Exact repeats tie completely and collapse to one row. Ties on ``version`` go to
    the greatest ``tie_break`` values, NULL lowest.

    The filter on ``row_number() == 1`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a key that is hot in the input
    (one place fetched far more often than the rest) sends at most one row per map
    partition across the network.
    """
    order = [F.desc_nulls_last(version)] + [F.desc_nulls_last(c) for c in tie_break if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
