"""Alerts for locations that fall silent, raised while fetches arrive.

Each location's state is the list of its spells of reporting: runs of reports none of which
is further than the allowed gap from the next. What lies between two spells is a silence, and
after the last spell a timer waits for the next report. Reports may arrive in any order; a
late one can lengthen a spell, join two or stand alone in a silence and split it.

Timers follow event time, the newest run seen for any location. The watermark lags behind it
by ``LATENESS``, so that no report within that time is dropped as late, and each timer is set
earlier by as much, so that it still goes off on time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratus.sources.snapshots import succeeded

#: How late a report may arrive and still count, in seconds: ten years.
LATENESS = 10 * 365 * 86_400

_CLOCK_START = "timestamp_ntz'1970-01-01'"
_SILENCES = "location_id long, silences array<struct<since:long,resumed:long>>"


def _seconds(time: str) -> Column:
    """Seconds on the runner's clock, whatever the session's time zone."""
    return F.expr(f"timestampdiff(second, {_CLOCK_START}, {time})")


def _clock(seconds: str) -> Column:
    return F.expr(f"timestampadd(second, {seconds}, {_CLOCK_START})")


def with_reports(spells: list[int], reports: np.ndarray, gap: int) -> list[int]:
    """``spells`` (first and last report of each, ascending) with more ``reports`` added."""
    for time in np.unique(reports).tolist():
        # Ends of spells that the report reaches lie between these places.
        low, high = bisect_left(spells, time - gap), bisect_right(spells, time + gap)
        low, high = low - low % 2, high + high % 2
        spells[low:high] = [min(spells[low:high] + [time]), max(spells[low:high] + [time])]
    return spells


def follow_silences(attempts: DataFrame, gap_hours: int = 72) -> DataFrame:
    """A stream of ``(location_id, silences)`` from a stream of fetch attempts: all silences
    of a location, in seconds, each time that they may have changed. A silence still open has
    no ``resumed``. Locations that never reported do not appear."""
    gap = gap_hours * 3600

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spells = list(state.get[0]) if state.exists else []
        for batch in batches:
            spells = with_reports(spells, batch["seconds"][batch["reported"]].to_numpy(), gap)
        if not spells:
            return
        state.update((spells,))
        due = (spells[-1] + gap - LATENESS) * 1000
        overdue = state.hasTimedOut or due < state.getCurrentWatermarkMs()
        if not overdue:
            state.setTimeoutTimestamp(due)
        silences = [{"since": end, "resumed": start} for end, start in zip(spells[1::2], spells[2::2])]
        if overdue:
            silences.append({"since": spells[-1], "resumed": None})
        yield pd.DataFrame({"location_id": [key[0]], "silences": [silences]})

    # Failed attempts stay in: they move the clock on.
    timed = attempts.select(
        "location_id", _seconds("run_ts").alias("seconds"), (succeeded() & F.col("payload").isNotNull()).alias("reported")
    ).withColumn("time", F.timestamp_seconds("seconds"))
    return timed.withWatermark("time", f"{LATENESS} seconds").groupBy("location_id").applyInPandasWithState(
        follow, _SILENCES, "spells array<long>", "update", GroupStateTimeout.EventTimeTimeout
    )


def store_alerts(attempts: DataFrame, root: str, gap_hours: int = 72) -> None:
    """Follows everything available on the stream ``attempts`` and stores each change of a
    location's silences under its batch. State and progress are kept beside them: a restart
    goes on from there, and a batch that runs again replaces its own rows."""

    def store(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    query = (
        follow_silences(attempts, gap_hours)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, root: str, gap_hours: int = 72) -> DataFrame:
    """The alerts as they stand: ``(location_id, silent_since, alert_at, resumed_at)``."""
    changes = spark.read.schema(f"{_SILENCES}, batch_id long").parquet(f"{root}/changes")
    latest = changes.groupBy("location_id").agg(F.max_by("silences", "batch_id").alias("silences"))
    return latest.select("location_id", F.inline("silences")).select(
        "location_id", _clock("since").alias("silent_since"), _clock(f"since + {gap_hours * 3600}").alias("alert_at"),
        _clock("resumed").alias("resumed_at"),
    )
