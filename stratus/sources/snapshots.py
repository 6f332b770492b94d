"""Fetch replies (snapshots): attempts, stored bodies and their parse.

A fetch attempt is identified by its file name. Re-delivered copies of an
attempt carry the same name and content, so every reader collapses them to one
row per ``source_file`` with a map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import DAILY_VARIABLES, EXPECTED_UNITS, MEASURE_COLUMNS
from stratus.functions.parsing import city_from_file, coerce_measure, finite, parse_iso_date
from stratus.sources.schemas import PAYLOAD

# A payload is one JSON object, so it opens with '{' after optional JSON white space.
_OBJECT_OPEN = r"^[ \t\r\n]*\{"
_END = "end of the body"
# Texts joined by commas in which the cast finds nothing but ISO dates or decimal numerals.
_PLAIN_DATES = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?:,|\z))*+\z"
_PLAIN_NUMBERS = r"^[0-9eE+.,\s-]*+\z"
#: Bodies read from files are passed on once they are this large together.
_BATCH_BYTES = 16 << 20
_LISTED = T.ArrayType(T.StructType([*PAYLOAD.fields, T.StructField(_END, T.StringType())]))


def succeeded(status: Column | None = None) -> Column:
    return F.coalesce((status if status is not None else F.col("http_status")) == 200, F.lit(False))


def fetch_attempts(snapshots: DataFrame, *more: Column) -> DataFrame:
    """One row per attempt (distinct ``source_file``), with its least ``landed_at``
    and ``more`` aggregates.

    Copies agree on everything but the landing time, so ``min`` keeps the result
    independent of the order rows arrive in.
    """
    return snapshots.groupBy("source_file").agg(
        F.min("location_id").alias("location_id"),
        F.min("run_ts").alias("run_ts"),
        F.min("http_status").alias("http_status"),
        F.min("error").alias("error"),
        F.min("landed_at").alias("landed_at"),
        *more,
    ).withColumn("city", city_from_file("source_file"))


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Reply files stored one JSON document per ``*.json`` file in ``folder`` (not
    recursive), in the stored-reply layout (``source_file``, ``city``, ``payload``)
    so the same parse and flatten apply.

    A folder may hold millions of small files. One task lists their names as a stream and
    deals them out, so neither Spark's driver nor a task holds the whole list; each file is
    then read whole where its name went. A store that Arrow cannot open is listed by Spark.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(at).toUri().toString()
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return _read_through_spark(spark, folder)

    def listed(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _json_names(uri)
        while some := list(islice(names, 10_000)):
            yield pa.record_batch({"source_file": pa.array(some, pa.string())})

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            names, texts, size = [], [], 0
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}") as file:
                    texts.append(file.read())
                names.append(name)
                size += len(texts[-1])
                if size > _BATCH_BYTES:
                    yield pa.record_batch({"source_file": names, "body": pa.array(texts, pa.binary())})
                    names, texts, size = [], [], 0
            yield pa.record_batch({"source_file": pa.array(names, pa.string()), "body": pa.array(texts, pa.binary())})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = spark.range(1, numPartitions=1).mapInArrow(listed, "source_file string").repartition(tasks, "source_file")
    return names.mapInArrow(bodies, "source_file string, body binary").select(
        "source_file", F.col("body").cast("string").alias("payload"), city_from_file("source_file").alias("city")
    )


def _json_names(uri: str) -> Iterator[str]:
    """Names of the ``*.json`` files directly in a folder."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.name.endswith(".json") and entry.is_file())
    else:
        found = store.get_file_info(fs.FileSelector(path))
        yield from (file.base_name for file in found if file.is_file and file.base_name.endswith(".json"))


def _read_through_spark(spark: SparkSession, folder: str) -> DataFrame:
    """The file name comes from the file's metadata, where it is URL-encoded
    (``new york`` arrives as ``new%20york``); a literal ``+`` is protected before decoding."""
    raw = (
        spark.read.option("pathGlobFilter", "*.json")
        .text(folder, wholetext=True)
        .select(F.col("value").alias("payload"), F.col("_metadata.file_name").alias("_name"))
    )
    name = F.url_decode(F.regexp_replace("_name", r"\+", "%2B"))
    return raw.select(name.alias("source_file"), "payload").withColumn("city", city_from_file("source_file"))


def stored_copies(snapshots: DataFrame) -> DataFrame:
    """Successful replies with a body, re-delivered copies included, without a
    shuffle. For consumers that copies cannot change (newest version, distinct
    counts, minima and maxima) or that de-duplicate a small per-file summary
    instead of the body."""
    return snapshots.where(succeeded() & F.col("payload").isNotNull()).select(
        "source_file", "location_id", "run_ts", "payload", "landed_at", city_from_file("source_file").alias("city")
    )


def stored_files(snapshots: DataFrame) -> DataFrame:
    """Successful replies with a body, one row per file: the bronze layer's rows.

    This shuffles the bodies once; the ingest job does it when it stores bronze,
    so jobs reading stored bronze start from unique files."""
    return (
        snapshots.where(succeeded() & F.col("payload").isNotNull())
        .groupBy("source_file")
        .agg(
            F.min("location_id").alias("location_id"),
            F.min("run_ts").alias("run_ts"),
            F.any_value("payload").alias("payload"),
            F.min("landed_at").alias("landed_at"),
        )
        .withColumn("city", city_from_file("source_file"))
    )


def parse_payload(files: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``doc`` (the payload under the declared schema) and ``parsed`` (1 when
    the payload is one valid JSON object, else 0; then ``doc`` is NULL). A field of
    another type than declared is NULL, the others keep their values; of equal keys the
    last counts.

    The payload is parsed once; later columns read fields of ``doc``. Callers keep
    conditions on ``doc`` inside expressions (``when``, generators over a NULL
    array, aggregates that skip NULL) rather than in a ``where``: the optimizer
    pushes a filter below this projection and would repeat the parse in it.
    """
    # In a list before a closing mark, one valid object is the first of two elements; text after
    # it, a second object or a missing end leave the mark elsewhere or out of reach.
    body = F.col(payload_col)
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":1}}]')), _LISTED, {"allowSingleQuotes": "false"})
    whole = body.rlike(_OBJECT_OPEN) & (F.size("_listed") == 2) & F.get("_listed", F.lit(1))[_END].isNotNull()
    return (
        files.withColumn("_listed", listed)
        .withColumn("parsed", F.when(whole, F.lit(1)).otherwise(F.lit(0)))
        .withColumn("doc", F.when(F.col("parsed") == 1, F.get("_listed", F.lit(0))))
        .drop("_listed")
    )


def units_ok(doc: Column) -> Column:
    """1 when daily_units names exactly the expected unit for all four measures."""
    units = doc["daily_units"]
    checks = [F.coalesce(units[name] == F.lit(unit), F.lit(False)) for name, unit in EXPECTED_UNITS.items()]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def envelope(parsed_files: DataFrame) -> DataFrame:
    """The bronze scan: per stored file, whether it parses and its envelope fields."""
    doc = F.col("doc")
    time = doc["daily"]["time"]
    return parsed_files.select(
        "source_file",
        "city",
        F.col("parsed").cast("int").alias("parsed"),
        coerce_measure(doc["latitude"]).alias("latitude"),
        coerce_measure(doc["longitude"]).alias("longitude"),
        coerce_measure(doc["elevation"]).alias("elevation"),
        coerce_measure(doc["utc_offset_seconds"]).cast("int").alias("utc_offset_seconds"),
        doc["timezone"].alias("timezone"),
        F.when(time.isNotNull(), F.size(time)).cast("int").alias("n_days"),
        F.when(F.col("parsed") == 1, units_ok(doc)).cast("int").alias("units_ok"),
    )


def flatten_days(parsed_files: DataFrame, *carried: str, every_file: bool = False) -> DataFrame:
    """One row per element of ``daily.time`` of every parsed file, with the file's columns
    ``carried``. With ``every_file`` a file without such elements has one row, whose ``pos`` is
    NULL.

    The measure at the same position is taken from each array; a short or absent
    array gives NULL and surplus elements are ignored. Rows carry ``pos``,
    ``date_text`` and ``date_status`` so that malformed dates can be quarantined.
    Text becomes dates and numbers while it is still in the file's arrays, see :func:`_typed`.
    """
    daily = F.col("doc")["daily"]
    time, last = daily["time"], F.size(daily["time"]) - 1
    measures = [daily[name] for name in MEASURE_COLUMNS]

    # No filter on ``parsed``: a filter would be pushed below the parse and repeat it
    # for every use. An unparsed file has a NULL ``doc``, which generates no rows.
    # What stands beside a generator is computed for each row it makes, so the place of
    # a file is read before.
    placed = parsed_files.withColumns({
        "latitude": coerce_measure(F.col("doc")["latitude"]),
        "longitude": coerce_measure(F.col("doc")["longitude"]),
        "timezone": F.col("doc")["timezone"],
        "_plain_dates": F.concat_ws(",", time).rlike(_PLAIN_DATES),
        "_plain_numbers": F.concat_ws(",", *measures).rlike(_PLAIN_NUMBERS),
    }).withColumns({
        "date_text": time,
        "date": _typed(time, F.col("_plain_dates"), "date", parse_iso_date),
        "pos": F.when(last >= 0, F.sequence(F.lit(0), last)),
        **{
            column: F.coalesce(
                F.slice(_typed(texts, F.col("_plain_numbers"), "double", coerce_measure), F.lit(1), F.greatest(last + 1, F.lit(0))),
                F.array().cast("array<double>"),
            )
            for column, texts in zip(MEASURE_COLUMNS.values(), measures)
        },
    })
    rows = placed.select(
        *carried,
        "source_file",
        "city",
        "latitude",
        "longitude",
        "timezone",
        (F.inline_outer if every_file else F.inline)(F.arrays_zip("date_text", "date", "pos", *MEASURE_COLUMNS.values())),
    )
    missing = F.col("date_text").isNull() | (F.col("date_text") == "")
    typed = rows.select(
        "date",
        "city",
        "latitude",
        "longitude",
        "timezone",
        *[finite(column).alias(column) for column in MEASURE_COLUMNS.values()],
        "source_file",
        "pos",
        "date_text",
        F.when(missing, "missing").when(F.col("date").isNotNull(), "ok").otherwise("malformed").alias("date_status"),
        *carried,
    )
    return typed.withColumn("temp_range_celsius", F.col("temp_max_celsius") - F.col("temp_min_celsius"))


def _typed(texts: Column, plain: Column, kind: str, parse: Callable[[Column], Column]) -> Column:
    """An array of texts as values of ``kind``, NULL where ``parse`` gives none.

    Spark's cast takes more forms than ``parse`` (``1d``, ``2025-1-5``), so each text would
    have to be screened. One look at all texts of a file joined by commas tells whether they
    are ``plain``, so that the cast alone gives the same values; only other files are screened
    text by text.
    """
    return F.when(plain, texts.try_cast(f"array<{kind}>")).otherwise(F.transform(texts, parse))


assert tuple(MEASURE_COLUMNS) == DAILY_VARIABLES
