"""Jobs that keep and read the past: every version of the city-day table, what was known
each evening, and how the archive grew.

``history/month=<month>/`` under a job's output folder holds the versions by the month of
their day, so newly landed files rewrite only the months they cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import growth
from stratus.operators.versions import VERSION_COLUMNS, as_known_that_evening, valid_at, versions
from stratus.sources import storage, tables
from stratus.sources.snapshots import flatten_days, parse_payload, stored_copies

_HISTORY = (
    "date date, city string, source_file string, temp_max_celsius double, temp_min_celsius double, "
    "precipitation_mm double, wind_speed_max_kmh double, valid_from timestamp_ntz, valid_to timestamp_ntz, month date"
)


def landed_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of every stored reply with the time from which they were known."""
    rows = flatten_days(parse_payload(stored_copies(snapshots)), "landed_at").where(F.col("date_status") != "malformed")
    return rows.withColumnRenamed("landed_at", "valid_from").withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).select(*VERSION_COLUMNS)


def extend_history(snapshots: DataFrame, out_root: str) -> None:
    """Adds landed files to the stored history. Files may come in any order and repeatedly."""
    spark, path = snapshots.sparkSession, f"{out_root}/history"
    rows = storage.saved(landed_rows(snapshots).withColumn("month", F.trunc("date", "month")), "landed-rows")
    if storage.exists(spark, path):
        months = [row.month for row in rows.select("month").distinct().collect()]
        touched = F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() & F.lit(None in months))
        rows = rows.unionByName(spark.read.schema(_HISTORY).parquet(path).where(touched))
    merged = storage.saved(versions(rows).withColumn("month", F.trunc("date", "month")), "history")
    storage.write_partitioned(storage.cluster_by(merged, "month"), path, "month")


def read_history(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(_HISTORY).parquet(f"{out_root}/history").select(*VERSION_COLUMNS)


def city_days_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The city-day rows as known at ``time``."""
    return history.where(valid_at(F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz"))).drop("valid_from", "valid_to")


def city_day_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every version of each place-day of the snapshots and returns them with the time
    they were valid."""
    out = storage.new_run_dir(spark, "history")
    extend_history(tables.snapshots(spark, tables_dir), out)
    return read_history(spark, out)


def point_in_time_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows that show each day as it was known that evening."""
    return as_known_that_evening(city_day_history(spark, tables_dir))


def archive_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct place-days and cities covered by the end of each month of landing."""
    out = storage.new_run_dir(spark, "growth")
    growth.add_landed(tables.snapshots(spark, tables_dir), out)
    return growth.growth(spark, out)
