"""Jobs over the stored fetch replies (``snapshots``) and the location list.

A reply body is parsed once per job with the declared payload schema; every
column downstream reads fields of that parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import SILVER_COLUMNS
from stratus.operators import aggregates, audit, extremes, fetch, landings, shifts
from stratus.operators.dedup import latest_per_key
from stratus.operators.gold import city_day_table, enrich
from stratus.sources import tables
from stratus.sources.reports import silver_from_reports
from stratus.sources.snapshots import (
    envelope, fetch_attempts, flatten_days, parse_payload, stored_copies, stored_files,
)


def parsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored reply once (bodies de-duplicated by file name), parsed."""
    return parse_payload(stored_files(tables.snapshots(spark, tables_dir)))


def parsed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reply, re-delivered copies included, parsed where it was read;
    no body crosses the network."""
    return parse_payload(stored_copies(tables.snapshots(spark, tables_dir)))


def snapshot_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every stored snapshot, each file once; malformed dates are
    left out."""
    rows = flatten_days(parsed_files(spark, tables_dir))
    return rows.where(F.col("date_status") != "malformed").select(*SILVER_COLUMNS)


def _copies_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every copy with their position: for consumers that copies
    cannot change or that de-duplicate narrow rows themselves."""
    rows = flatten_days(parsed_copies(spark, tables_dir))
    return rows.where(F.col("date_status") != "malformed").select(*SILVER_COLUMNS, "pos")


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored snapshot once: whether it parses, and its envelope. Copies are
    parsed where they are read and only the envelope rows are de-duplicated."""
    return envelope(parsed_copies(spark, tables_dir)).dropDuplicates(["source_file"])


def request_plan(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01") -> DataFrame:
    """One archive request per listed location for the window ending on ``as_of``."""
    return fetch.request_plan(tables.locations(spark, tables_dir), as_of)


def fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts with their status and error; repeated deliveries once."""
    attempts = fetch_attempts(tables.snapshots(spark, tables_dir))
    return audit.failed(attempts).select("source_file", "location_id", "city", "run_ts", "http_status", "error")


def fetch_outcomes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.outcomes_by_run(fetch_attempts(tables.snapshots(spark, tables_dir)))


def location_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.location_health(
        fetch_attempts(tables.snapshots(spark, tables_dir)), tables.locations(spark, tables_dir)
    )


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.coordinate_drift(tables.locations(spark, tables_dir), parsed_copies(spark, tables_dir))


def unit_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unit_counts(parsed_copies(spark, tables_dir))


def measure_coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.coercion_audit(parsed_copies(spark, tables_dir))


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every stored snapshot, the checks a strict run aborts on."""
    return audit.validation_problems(parsed_copies(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    failed = audit.failed(fetch_attempts(tables.snapshots(spark, tables_dir)))
    return audit.quality_metrics(parsed_copies(spark, tables_dir), failed, as_of)


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies cannot change distinct counts, minima or maxima, so they are kept."""
    return audit.revisions(_copies_silver(spark, tables_dir))


def city_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much provisional days are revised: first-delivered against final values."""
    return audit.first_and_final_values(_copies_silver(spark, tables_dir))


def approx_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_monthly_counts(_copies_silver(spark, tables_dir))


def combined_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row of every place-day over both channels: every silver row of the
    snapshots and of the flat feed, newest file winning across them. Copies of a reply tie
    completely under the newest-version rule, so they need no shuffle of their own."""
    feed = silver_from_reports(tables.daily_reports(spark, tables_dir))
    snap = _copies_silver(spark, tables_dir).drop("pos")
    return latest_per_key(snap.unionByName(feed))


def combined_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city-day table from both channels."""
    return enrich(combined_latest(spark, tables_dir))


def out_of_order_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same city."""
    return landings.out_of_order(fetch_attempts(tables.snapshots(spark, tables_dir)))


def source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the fetched snapshots and the flat feed overlap, and how far they disagree."""
    fetched = city_day_table(_copies_silver(spark, tables_dir).drop("pos"))
    reported = city_day_table(silver_from_reports(tables.daily_reports(spark, tables_dir)))
    return aggregates.compare_channels(fetched, reported)


def backfill_plan(spark: SparkSession, tables_dir: str, first: str = "2025-01-01", last: str = "2025-12-31") -> DataFrame:
    """The archive requests that would fill every gap of the year's city-day table, over
    both channels."""
    return fetch.backfill_requests(tables.locations(spark, tables_dir), combined_gold(spark, tables_dir), first, last)


def daily_range_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the level of a city's daily temperature range changed lastingly."""
    return shifts.range_shifts(combined_gold(spark, tables_dir))


def rain_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rainfall to expect once in 10 and in 50 years, per city."""
    return extremes.rain_return_levels(combined_gold(spark, tables_dir))
