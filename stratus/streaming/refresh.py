"""Folding newly landed snapshots into the stored layers with Structured Streaming.

The newest-version rule is a maximum over a total order (source file, then the
measures), so it can be applied incrementally: the new winner of a place-day is
the greater of the stored winner and the batch's rows. The stored gold table
(partitioned by day) is the state: beside its own columns it keeps those of the
winning silver row. Each micro-batch, in ``foreachBatch``:

1. drops attempts already applied (a ledger of files, partitioned by run month so
   the lookup reads only the months the batch's files belong to) and writes the
   remaining bodies once, for the steps that read them;
2. writes the batch's new silver rows and quarantine under ``batch_id=<id>``;
3. merges the batch's rows with the stored winners of the days it touches and
   rewrites only those days of ``gold`` and ``summary``.

Every write of a batch replaces a folder named by its batch id or the days it
touches, so replaying a batch after a failure changes nothing; the streaming
checkpoint (kept next to the tables) makes a restart resume after the last
committed batch. Plain Parquet has no multi-table commit, so one writer per
output folder is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import GOLD_COLUMNS, SILVER_COLUMNS, SUMMARY_COLUMNS
from stratus.operators import aggregates
from stratus.operators.dedup import latest_per_key
from stratus.operators.fetch import outcomes_by_run
from stratus.operators.gold import enrich
from stratus.plans.layers import store_silver
from stratus.sources import schemas, storage
from stratus.sources.snapshots import fetch_attempts, stored_files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: The silver columns of stored city-days, all of which the gold table keeps.
_WINNERS = T.StructType([schemas.SILVER[c] for c in SILVER_COLUMNS])


def _read_partitions(spark: SparkSession, path: str, col: str, values: list, schema=None) -> DataFrame | None:
    """Reads only the partition folders ``col=<value>`` that exist, so a read of a
    few days never lists the whole table. Returns None when none exists."""
    folders = (f"{path}/{col}={_NULL_PARTITION if v is None else v}" for v in values)
    paths = [folder for folder in folders if storage.exists(spark, folder)]
    if not paths:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def _values_of(df: DataFrame, col: str) -> list:
    """Distinct days or months of a batch. They come from a bounded calendar, so the
    list is small whatever the batch size."""
    return [r[0] for r in df.select(col).distinct().collect()]


class LayerStore:
    """Paths of the incrementally maintained tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _new_files(spark: SparkSession, store: LayerStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Files of the batch not applied by an earlier batch, written once and read back.
    The lookup reads the ledger of the batch's run months only."""
    run_month = F.trunc("run_ts", "month").alias("run_month")
    seen = _read_partitions(spark, store.path("files"), "run_month", _values_of(batch.select(run_month), "run_month"))
    files = stored_files(batch).select("*", run_month)
    if seen is not None:
        files = files.join(seen.where(F.col("batch_id") != batch_id).select("source_file"), "source_file", "left_anti")
    path = store.path(f"_staging/files/batch_id={batch_id}")
    files.write.mode("overwrite").parquet(path)
    return spark.read.schema(files.schema).parquet(path)


def _record(df: DataFrame, path: str, batch_id: int) -> None:
    """Adds a batch's rows to a ledger partitioned by run month and batch."""
    rows = storage.cluster_by(df.withColumn("batch_id", F.lit(batch_id)), "run_month")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month", "batch_id").parquet(path)


def apply_snapshot_batch(batch: DataFrame, batch_id: int, store: LayerStore, update_gold: bool = True) -> None:
    """One micro-batch of landed snapshot rows into silver, gold and summary."""
    spark = batch.sparkSession
    files = _new_files(spark, store, batch, batch_id)
    _record(files.select("source_file", "run_month"), store.path("files"), batch_id)
    store_silver(files, store.path(f"silver/batch_id={batch_id}"), store.path(f"quarantine/batch_id={batch_id}"))
    if update_gold:
        rows = spark.read.schema(schemas.SILVER).parquet(store.path(f"silver/batch_id={batch_id}"))
        merge_latest(spark, store, rows, batch_id)


def merge_latest(spark: SparkSession, store: LayerStore, rows: DataFrame, batch_id: int) -> None:
    """Merges silver rows into the stored winners and rewrites the touched days."""
    days = _values_of(rows, "date")
    if not days:
        return
    candidates = rows.select(*SILVER_COLUMNS)
    stored = _read_partitions(spark, store.path("gold"), "date", days, _WINNERS)
    if stored is not None:
        candidates = candidates.unionByName(stored.select(*SILVER_COLUMNS))
    merged_path = store.path(f"_staging/latest/batch_id={batch_id}")
    latest_per_key(candidates).write.mode("overwrite").parquet(merged_path)
    merged = spark.read.schema(schemas.SILVER).parquet(merged_path)
    gold = enrich(merged, "timezone", "source_file")
    storage.write_partitioned(storage.cluster_by(gold, "date", "city", by_range=True), store.path("gold"), "date")
    summary = aggregates.daily_summary(gold)
    storage.write_partitioned(storage.cluster_by(summary, "date", by_range=True), store.path("summary"), "date")


def apply_attempt_batch(batch: DataFrame, batch_id: int, store: LayerStore) -> None:
    """One micro-batch of landed attempts into the attempt ledger and the per-run
    outcome table; only the run months the batch touches are recomputed."""
    spark = batch.sparkSession
    attempts = fetch_attempts(batch).withColumn("run_month", F.trunc("run_ts", "month"))
    ledger = store.path("attempts")
    months = _values_of(attempts, "run_month")
    if not months:
        return
    seen = _read_partitions(spark, ledger, "run_month", months)
    if seen is not None:
        attempts = attempts.join(seen.where(F.col("batch_id") != batch_id).select("source_file"), "source_file", "left_anti")
    _record(attempts.select("source_file", "location_id", "run_ts", "http_status", "run_month"), ledger, batch_id)
    touched = _read_partitions(spark, ledger, "run_month", months)
    outcomes = outcomes_by_run(touched).withColumn("run_month", F.trunc("run_ts", "month"))
    storage.write_partitioned(storage.cluster_by(outcomes, "run_month"), store.path("outcomes"), "run_month")


def _run(stream: DataFrame, store: LayerStore, handler, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(lambda df, batch_id: handler(df, batch_id, store))
        .option("checkpointLocation", f"{store.checkpoint}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def snapshot_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed snapshot files (Parquet, the ``snapshots`` layout) as a stream, oldest
    file first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schemas.SNAPSHOTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def refresh_layers(stream: DataFrame, root: str) -> LayerStore:
    """Processes everything available on ``stream`` into the layers under ``root``
    and stops; calling it again later resumes from the checkpoint."""
    store = LayerStore(root)
    _run(stream, store, apply_snapshot_batch, "layers")
    return store


def append_silver(stream: DataFrame, root: str) -> LayerStore:
    """Appends each new file's silver rows exactly once; no gold maintenance."""
    store = LayerStore(root)

    def handler(df, batch_id, st):
        apply_snapshot_batch(df, batch_id, st, update_gold=False)

    _run(stream, store, handler, "silver")
    return store


def monitor_fetches(stream: DataFrame, root: str) -> LayerStore:
    store = LayerStore(root)
    _run(stream, store, apply_attempt_batch, "fetches")
    return store


def read_gold(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.schema(schemas.GOLD).parquet(store.path("gold")).select(*GOLD_COLUMNS)


def read_summary(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.schema(schemas.SUMMARY).parquet(store.path("summary")).select(*SUMMARY_COLUMNS)


def read_silver(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.schema(schemas.SILVER).parquet(store.path("silver")).select(*SILVER_COLUMNS)


def read_outcomes(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.schema(schemas.OUTCOMES).parquet(store.path("outcomes")).select(
        "run_ts", "attempts", "succeeded", "failed", "locations"
    )
