"""Jobs that store the layers.

Layout under a job's output folder:

* ``bronze/run_id=<stamp>/``  -- one row per stored reply; a rerun of a run
  replaces only that run's partition
* ``fetch_errors/run_id=<stamp>/`` -- failed attempts of each run
* ``silver/month=<month>/``   -- every flattened row, all versions kept
* ``quarantine/``             -- unparsable payloads and rows with malformed dates
* ``gold/date=<day>/``        -- the city-day table, one partition per day
* ``summary/date=<day>/``     -- the daily summary, one partition per day

Partitioning gold and the summary by day lets a refresh of a date window (or an
incremental batch) overwrite only the days it touches. Each stage reads the
previous stage back from storage, which also cuts lineage: a lost executor
recomputes from the stored table, not from the raw replies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import FILE_STAMP_FORMAT, GOLD_COLUMNS, MEASURES, SILVER_COLUMNS, SUMMARY_COLUMNS
from stratus.operators import aggregates, fetch
from stratus.operators.audit import assert_valid, judge_runs, validation_problems
from stratus.operators.dedup import latest_per_key
from stratus.operators.fetch import request_plan, split_replies
from stratus.operators.gold import enrich
from stratus.operators.units import restate, units_if_odd
from stratus.sources import schemas, storage, tables
from stratus.sources.reports import rejected, silver_from_reports, typed_reports
from stratus.sources.snapshots import (
    fetch_attempts, flatten_days, parse_payload, read_json_folder, stored_copies, stored_files, succeeded,
)


def _p(root: str, name: str) -> str:
    return f"{root}/{name}"


# ---------------------------------------------------------------- bronze ----

def store_bronze(replies: DataFrame, out_root: str) -> None:
    """Writes successful replies to ``bronze`` and the rest to ``fetch_errors``,
    both partitioned by run stamp. Re-running a run replaces all that it stored before,
    also where a fetch now has the other outcome; other runs stay as they were."""
    bronze, errors = split_replies(replies)
    runs = replies.select(F.date_format("run_ts", FILE_STAMP_FORMAT).alias("run_id")).distinct()
    for rows, name in ((bronze, "bronze"), (errors, "fetch_errors")):
        stamped = rows.withColumn("run_id", F.date_format("run_ts", FILE_STAMP_FORMAT))
        ordered = storage.cluster_by(stamped, "run_id", "source_file", by_range=True)
        storage.replace_partitions(ordered, _p(out_root, name), "run_id", runs)


def read_bronze(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE).parquet(_p(out_root, "bronze")).select(
        "source_file", "location_id", "city", "run_ts", "payload"
    )


def recorded_replies(snapshots: DataFrame) -> DataFrame:
    """The service's recorded replies, one per attempt (copies once), in the shape
    the fetcher produces; failed attempts have no body."""
    return fetch_attempts(snapshots, F.any_value(F.when(succeeded(), F.col("payload")), ignoreNulls=True).alias("payload")).select(
        "source_file", "location_id", "city", "run_ts", "http_status", "error", "payload"
    )


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every recorded reply as bronze (successes) or an error row (failures),
    partitioned by run stamp, and returns the stored bronze rows."""
    out = storage.new_run_dir(spark, "ingest")
    store_bronze(recorded_replies(tables.snapshots(spark, tables_dir)), out)
    return read_bronze(spark, out)


def run_ingest(replies: DataFrame, out_root: str) -> DataFrame:
    """Stores the replies of an ingest run and returns the outcome of every request.

    A reply is stored if it succeeded with one valid JSON object; any other is an error
    row and leaves the other locations alone. ``replies`` is written once first, so no
    request is sent twice.
    """
    outcomes = storage.saved(parse_payload(replies).drop("doc"), "replies")
    stored = succeeded() & (F.col("parsed") == 1)
    reason = F.when(succeeded(), F.lit("reply is not a JSON object")).otherwise(F.lit("no reply"))
    outcomes = outcomes.withColumn("error", F.when(~stored, F.coalesce("error", reason)))
    failed = F.when(stored, F.col("http_status"))
    store_bronze(outcomes.withColumn("http_status", failed), out_root)
    return outcomes.select(
        "location_id", "city", "http_status", F.when(stored, 1).otherwise(0).alias("stored"),
        F.when(stored, F.col("source_file")).alias("source_file"), F.when(stored, F.col("payload")).alias("payload"), "error",
    )


def ingest_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = dt.datetime(2025, 7, 1, 6)) -> DataFrame:
    """One whole ingest run over the listed locations: requests for the lookback window,
    answered from the recorded attempts, stored as bronze and error rows."""
    plan = request_plan(tables.locations(spark, tables_dir), run_ts.date())
    answered = fetch.recorded_replies(plan, tables.snapshots(spark, tables_dir), run_ts)
    return run_ingest(answered, storage.new_run_dir(spark, "ingest-run"))


# ---------------------------------------------------------------- silver ----

def _silver_and_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` are the days of all files, with a row for files without any, and ``parsed``."""
    malformed = F.col("date_status") == "malformed"
    silver = rows.where(F.col("pos").isNotNull() & ~malformed).select(*SILVER_COLUMNS)
    reason = F.when(malformed, "malformed_date").when(F.col("parsed") == 0, "unparsable_payload")
    quarantine = rows.select("source_file", "city", "date_text", reason.alias("reason")).where("reason is not null")
    return silver, quarantine


def build_silver(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantine rows) of stored replies, lazily."""
    return _silver_and_quarantine(flatten_days(parse_payload(files), "parsed", every_file=True))


def store_silver(files: DataFrame, silver_path: str, quarantine_path: str,
                 by_month: bool = False, strict: bool = False) -> DataFrame:
    """Writes the quarantine and the silver rows of stored replies, and returns the files in odd
    units as :func:`odd_units` lists them.

    Bodies are parsed once: their days are written as they come, and both tables are made
    from these. With ``by_month`` silver is partitioned by the month of
    its date, so a refresh of a date window reads only the months it covers. With
    ``strict`` any problem that :func:`validation_problems` lists stops the job before
    silver is written, naming a file; the quarantine is there for inspection.
    """
    parsed = parse_payload(files).withColumn("units", units_if_odd())
    days = flatten_days(parsed, "parsed", "units", every_file=True)
    only_malformed = F.when(F.col("date_status") == "malformed", F.col("date_text"))
    rows = storage.saved(days.withColumn("date_text", only_malformed), "flattened")
    silver, quarantine = _silver_and_quarantine(rows)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    if strict:
        assert_valid(validation_problems(parse_payload(files)))
    _write_silver_rows(silver, silver_path, by_month)
    return rows.where("units is not null").select("source_file", "units").dropDuplicates(["source_file"])


def _write_silver_rows(silver: DataFrame, path: str, by_month: bool) -> None:
    if by_month:
        silver = storage.cluster_by(silver.withColumn("month", F.trunc("date", "month")), "month")
        silver.write.mode("overwrite").partitionBy("month").parquet(path)
    else:
        silver.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER).parquet(_p(out_root, "silver")).select(*SILVER_COLUMNS)


def read_silver_months(spark: SparkSession, out_root: str) -> DataFrame:
    """Month-partitioned silver with its ``month`` partition column."""
    schema = T.StructType([*schemas.SILVER.fields, T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(_p(out_root, "silver"))


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.REJECTS).parquet(_p(out_root, "quarantine"))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattens every stored snapshot into typed silver rows (all versions kept),
    quarantining unparsable payloads and malformed dates; returns stored silver."""
    out = storage.new_run_dir(spark, "silver")
    store_silver(stored_files(tables.snapshots(spark, tables_dir)), _p(out, "silver"), _p(out, "quarantine"),
                 by_month=True)
    return read_silver(spark, out)


def load_clean_runs(snapshots: DataFrame, out_root: str) -> DataFrame:
    """Loads silver run by run in strict mode and returns the verdict on every run.

    A run with any faulty file leaves nothing in silver, also if it was accepted before; its
    verdict names a file and the problem. Loading a run again replaces its rows. Silver is
    partitioned by the day of the run here, as a folder for each run would hold a few rows only.
    """
    verdicts = storage.saved(judge_runs(parse_payload(stored_copies(snapshots))), "run-verdicts")
    clean = snapshots.join(verdicts.where("accepted = 1"), "run_ts", "left_semi")
    run_day, path = F.to_date("run_ts").alias("run_day"), _p(out_root, "silver")
    rows = flatten_days(parse_payload(stored_files(clean)), "run_ts").select(*SILVER_COLUMNS, "run_ts", run_day)
    days = verdicts.select(run_day).distinct()
    if storage.exists(snapshots.sparkSession, path):
        stored = snapshots.sparkSession.read.schema(rows.schema).parquet(path).join(days, "run_day", "left_semi")
        others = storage.saved(stored.join(verdicts, "run_ts", "left_anti"), "other-runs")
        rows = rows.unionByName(others)
    storage.replace_partitions(storage.cluster_by(rows, "run_day", "source_file", by_range=True), path, "run_day", days)
    return verdicts


def strict_silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the silver rows of the runs without a faulty file; one row per run tells
    whether it was accepted."""
    out = storage.new_run_dir(spark, "strict-silver")
    return load_clean_runs(tables.snapshots(spark, tables_dir), out).drop("first_problem")


def json_folder_to_silver(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Silver from a folder of reply files, one JSON document per ``*.json`` file named by
    city and run. Replaces silver and the quarantine under ``out_root``; returns silver."""
    store_silver(read_json_folder(spark, folder), _p(out_root, "silver"), _p(out_root, "quarantine"), by_month=True)
    return read_silver(spark, out_root)


# ------------------------------------------------------------------ gold ----

def write_gold(gold: DataFrame, out_root: str, days: Column | None = None) -> None:
    """Writes the city-day rows and then the daily summary computed from them, so the
    newest-version window runs once.

    Without ``days`` both tables are replaced. With it only the days it selects are:
    those that ``gold`` still has are overwritten, the others are emptied.
    """
    spark, window = gold.sparkSession, days is not None
    before = {r.date for r in read_gold(spark, out_root).where(days).select("date").distinct().collect()} if window else set()
    storage.write_partitioned(storage.cluster_by(gold, "date", "city", by_range=True), _p(out_root, "gold"), "date", window)
    stored = read_gold(spark, out_root).where(days if window else F.lit(True))
    gone = before - {r.date for r in gold.select("date").distinct().collect()} if before else set()
    for day in gone:
        for table in ("gold", "summary"):
            partition = f"{_p(out_root, table)}/date={day}"
            spark.read.parquet(partition).limit(0).write.mode("overwrite").parquet(partition)
    summary = aggregates.daily_summary(stored.where(~F.col("date").isin(gone)) if gone else stored)
    storage.write_partitioned(storage.cluster_by(summary, "date", by_range=True), _p(out_root, "summary"), "date", window)


def read_gold(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.GOLD).parquet(_p(out_root, "gold")).select(*GOLD_COLUMNS)


def read_summary(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.SUMMARY).parquet(_p(out_root, "summary")).select(*SUMMARY_COLUMNS)


def refresh_gold(spark: SparkSession, out_root: str) -> None:
    """Rebuilds gold and the summary from stored silver."""
    write_gold(enrich(latest_per_key(read_silver(spark, out_root))), out_root)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the city-day table end to end from all stored snapshots: silver
    and quarantine, then gold and the daily summary. Re-running gives the same
    tables. Returns the stored city-day table."""
    out = storage.new_run_dir(spark, "full-refresh")
    store_silver(stored_files(tables.snapshots(spark, tables_dir)), _p(out, "silver"), _p(out, "quarantine"),
                 by_month=True)
    refresh_gold(spark, out)
    return read_gold(spark, out)


def refresh_window(spark: SparkSession, out_root: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Recomputes gold and the summary for days ``first``..``last`` only.

    The day filter sits on the window's partition key, so Spark pushes it to the
    silver scan; dynamic partition overwrite then replaces just those days in the
    stored tables. Returns the recomputed rows.
    """
    lo, hi = F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")
    silver = read_silver_months(spark, out_root).where(
        F.col("month").between(F.trunc(lo, "month"), F.trunc(hi, "month")) & F.col("date").between(lo, hi)
    ).select(*SILVER_COLUMNS)
    gold = enrich(latest_per_key(silver))
    write_gold(gold, out_root, F.col("date").between(lo, hi))
    return read_gold(spark, out_root).where(F.col("date").between(lo, hi))


def refresh_date_range(spark: SparkSession, tables_dir: str,
                       first: str = "2025-03-01", last: str = "2025-03-31") -> DataFrame:
    """As after a backfill: with stored layers in place, rebuild the city-day table
    for one window of days, leaving every other day's files untouched."""
    out = storage.new_run_dir(spark, "date-range")
    store_silver(stored_files(tables.snapshots(spark, tables_dir)), _p(out, "silver"), _p(out, "quarantine"),
                 by_month=True)
    refresh_gold(spark, out)
    return refresh_window(spark, out, first, last)


def repair_units(spark: SparkSession, out_root: str, odd: DataFrame) -> DataFrame:
    """Rebuilds gold and the summary from stored silver with the measures of the files in
    ``odd`` restated in standard units, and returns the restated city-days.

    Silver keeps the delivered values, so a second repair gives the same tables.
    """
    rows = storage.saved(restate(latest_per_key(read_silver(spark, out_root)), odd), "unit-repair")
    write_gold(enrich(rows), out_root)
    return rows.where("restated").select(
        "date", "city", "source_file", *MEASURES, "temp_range_celsius", "flags_changed"
    )


def unit_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the layers of all snapshots with every value in °C, mm and km/h, and returns
    the city-days that had been delivered in other units."""
    out = storage.new_run_dir(spark, "unit-repair")
    odd = store_silver(stored_files(tables.snapshots(spark, tables_dir)), _p(out, "silver"), _p(out, "quarantine"),
                       by_month=True)
    return repair_units(spark, out, odd)


# ------------------------------------------------------------------ feed ----

def silver_to_gold(spark: SparkSession, daily_reports: DataFrame, out_root: str) -> DataFrame:
    """The flat feed through every layer: silver and quarantine, gold and summary,
    and the run report (one row, ``report/``) computed from the stored tables.
    Returns the stored report."""
    typed = typed_reports(daily_reports)
    rejected(typed).write.mode("overwrite").parquet(_p(out_root, "quarantine"))
    silver = typed.where(F.col("date_status") != "malformed").select(*SILVER_COLUMNS)
    _write_silver_rows(silver, _p(out_root, "silver"), by_month=True)
    refresh_gold(spark, out_root)
    report = aggregates.run_report(read_silver(spark, out_root), read_gold(spark, out_root))
    report.write.mode("overwrite").parquet(_p(out_root, "report"))
    return spark.read.parquet(_p(out_root, "report"))


def feed_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the feed's layers and returns the stored city-day table."""
    out = storage.new_run_dir(spark, "feed")
    silver_to_gold(spark, tables.daily_reports(spark, tables_dir), out)
    return read_gold(spark, out)


def export_csv(silver: DataFrame, gold: DataFrame, summary: DataFrame, out_root: str) -> None:
    """Silver, the city-day table and the summary as CSV with a header, columns in
    order and rows in (date, city) order with NULLs last (silver also by file),
    each replacing what was there."""
    storage.write_csv(silver.select(*SILVER_COLUMNS), _p(out_root, "silver_csv"),
                      storage.nulls_last("date", "city", "source_file"))
    storage.write_csv(gold.select(*GOLD_COLUMNS), _p(out_root, "gold_csv"), storage.nulls_last("date", "city"))
    storage.write_csv(summary.select(*SUMMARY_COLUMNS), _p(out_root, "summary_csv"), storage.nulls_last("date"))


def read_exports(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        storage.read_csv(spark, _p(out_root, "silver_csv"), schemas.SILVER),
        storage.read_csv(spark, _p(out_root, "gold_csv"), schemas.GOLD),
        storage.read_csv(spark, _p(out_root, "summary_csv"), schemas.SUMMARY),
    )


def export_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the feed's layers as CSV and returns the city-day table read back."""
    out = storage.new_run_dir(spark, "export")
    silver = silver_from_reports(tables.daily_reports(spark, tables_dir))
    silver.write.parquet(_p(out, "silver"))
    stored = read_silver(spark, out)
    gold = enrich(latest_per_key(stored))
    export_csv(stored, gold, aggregates.daily_summary(gold), out)
    return read_exports(spark, out)[1]
