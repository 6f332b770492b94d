"""Streaming jobs over the snapshots table: everything that has landed is folded into
stored layers by one available-now run, and the stored result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.sources import storage
from stratus.streaming import refresh, silences


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as a stream of its files. A pattern matches a table of one file as well
    as a folder of many."""
    return refresh.snapshot_stream(spark, f"{tables_dir}/snapshots.parque[t]", files_per_batch=100)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city-day table, kept equal to a full rebuild."""
    store = refresh.refresh_layers(landed(spark, tables_dir), storage.new_run_dir(spark, "stream"))
    return refresh.read_gold(spark, store)


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily cross-city summary of what has landed."""
    store = refresh.refresh_layers(landed(spark, tables_dir), storage.new_run_dir(spark, "stream"))
    return refresh.read_summary(spark, store)


def streaming_silver_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's silver rows, each file once."""
    store = refresh.append_silver(landed(spark, tables_dir), storage.new_run_dir(spark, "stream"))
    return refresh.read_silver(spark, store)


def streaming_fetch_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and failures per ingest run."""
    store = refresh.monitor_fetches(landed(spark, tables_dir), storage.new_run_dir(spark, "stream"))
    return refresh.read_outcomes(spark, store)


def silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations that stopped delivering for more than three days, and when they resumed."""
    out = storage.new_run_dir(spark, "silences")
    silences.store_alerts(landed(spark, tables_dir), out)
    return silences.read_alerts(spark, out)
