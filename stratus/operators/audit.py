"""Audits of stored snapshots and fetch attempts.

Per-file checks use higher-order array functions over the parsed document, so a
file is examined in one pass without exploding it; only the small per-file
results are aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.config import DAILY_VARIABLES, EXPECTED_UNITS, MEASURE_COLUMNS
from stratus.functions.parsing import NUMERAL_PATTERN, coerce_measure, date_status, parse_iso_date
from stratus.sources.snapshots import succeeded, units_ok

PROBLEMS = (
    "unparsable", "no_daily", "malformed_date", "repeated_date",
    "missing_array", "short_array", "long_array", "nonstandard_unit",
)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def file_problems() -> Column:
    """The problems of a parsed file, an array that is empty for a clean one. An
    unparsable file is reported only as such."""
    doc = F.col("doc")
    time = doc["daily"]["time"]
    n = F.size(time)
    arrays = [doc["daily"][m] for m in DAILY_VARIABLES]
    has_time = time.isNotNull()
    non_null = F.filter(time, lambda t: t.isNotNull())
    checks = {
        "unparsable": F.col("parsed") == 0,
        "no_daily": (F.col("parsed") == 1) & ~has_time,
        "malformed_date": has_time & F.exists(time, lambda t: date_status(t) == "malformed"),
        "repeated_date": has_time & (F.size(non_null) != F.size(F.array_distinct(non_null))),
        "missing_array": has_time & _any([a.isNull() for a in arrays]),
        "short_array": has_time & _any([a.isNotNull() & (F.size(a) < n) for a in arrays]),
        "long_array": has_time & _any([a.isNotNull() & (F.size(a) > n) for a in arrays]),
        "nonstandard_unit": (F.col("parsed") == 1) & (units_ok(doc) == 0),
    }
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]))


def validation_problems(parsed_files: DataFrame) -> DataFrame:
    """One row per (file, problem) found; clean files give no row. Copies of a file report
    the same problems; only the small problem rows are de-duplicated."""
    return parsed_files.select("source_file", "city", F.explode(file_problems()).alias("problem")).distinct()


def judge_runs(parsed_files: DataFrame) -> DataFrame:
    """One row per run: its files, how many have a problem, whether the run is accepted
    (none has), the first faulty file with its first problem, and the silver rows that an
    accepted run yields. Each copy of a file is reduced to its problems before copies are
    removed."""
    per_file = parsed_files.select(
        "run_ts", "source_file", file_problems().alias("problems"), F.size(F.col("doc")["daily"]["time"]).alias("days")
    ).dropDuplicates(["source_file"])
    faulty = F.size("problems") > 0
    runs = per_file.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(faulty).alias("bad_files"),
        F.min(F.when(faulty, F.struct("source_file", F.col("problems")[0].alias("problem")))).alias("first"),
        F.sum("days").alias("days"),
    )
    clean = F.col("bad_files") == 0
    return runs.select(
        "run_ts", "files", "bad_files", F.when(clean, 1).otherwise(0).alias("accepted"),
        F.col("first.source_file").alias("first_bad_file"),
        F.when(clean, F.col("days")).otherwise(0).cast("long").alias("silver_rows"),
        F.col("first.problem").alias("first_problem"),
    )


def assert_valid(problems: DataFrame) -> None:
    """Strict mode: fails when any problem exists, naming one file and its problem."""
    first = problems.select("source_file", "problem").limit(1).collect()
    if first:
        raise ValueError(f"snapshot {first[0]['source_file']!r} failed validation: {first[0]['problem']}")


def unit_counts(parsed_files: DataFrame) -> DataFrame:
    """Files per (measure, unit) over parsed files; the unit is NULL when absent.
    Each copy is reduced to its units first, and those small rows are made unique
    per file."""
    names = ("time", *DAILY_VARIABLES)
    units = F.col("doc")["daily_units"]
    per_file = parsed_files.select(
        "source_file", *[F.when(F.col("parsed") == 1, units[n]).alias(n) for n in names],
        F.col("parsed"),
    ).dropDuplicates(["source_file"])
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("unit")) for n in names])
    return (
        per_file.select(F.inline(F.when(F.col("parsed") == 1, pairs)))
        .groupBy("measure", "unit")
        .agg(F.count(F.lit(1)).cast("long").alias("files"))
    )


def _element_kind(e: Column) -> Column:
    """How one measure element was delivered: number, numeric_text, junk_text or null."""
    kind = F.schema_of_variant(e)
    text = F.try_variant_get(e, "$", "string")
    numeric_text = text.rlike(NUMERAL_PATTERN) & coerce_measure(text).isNotNull()
    return (
        F.when(F.is_variant_null(e), F.lit("null"))
        .when(kind == "STRING", F.when(numeric_text, F.lit("numeric_text")).otherwise(F.lit("junk_text")))
        .when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit("number"))
        .otherwise(F.lit("junk_text"))
    )


def _is_kind(kind: str):
    def test(x: Column) -> Column:
        return x == F.lit(kind)

    return test


def coercion_audit(parsed_files: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Per measure, how its cells were delivered, over every position of ``daily.time``.

    Telling a JSON number from a quoted numeral needs the JSON types, so these
    files are read a second time as variants. Each file is reduced to per-measure
    counts with array functions; those count rows are made unique per file (so a
    re-delivered copy counts once) and summed.
    """
    time = F.col("doc")["daily"]["time"]
    # Files without a parsed time array count zero positions.
    n = F.coalesce(F.when(time.isNotNull(), F.size(time)), F.lit(0))
    # Staged projections: the body is parsed into a variant once, each measure's
    # elements are classified once, and only then counted. Referencing the parse
    # from every count would repeat it where the plan is not code-generated.
    staged = parsed_files.select("source_file", n.alias("_n"), F.try_parse_json(F.col(payload_col)).alias("_v"))
    empty = F.array().cast("array<variant>")
    staged = staged.select(
        "source_file",
        "_n",
        *[
            F.transform(
                F.slice(F.coalesce(F.try_variant_get("_v", f"$.daily.{m}", "array<variant>"), empty), 1, F.col("_n")),
                _element_kind,
            ).alias(f"_k_{m}")
            for m in DAILY_VARIABLES
        ],
    )
    per_file = []
    for m in DAILY_VARIABLES:
        kinds = F.col(f"_k_{m}")
        for k in ("number", "numeric_text", "junk_text", "null"):
            per_file.append(F.size(F.filter(kinds, _is_kind(k))).alias(f"{m}__{k}"))
        per_file.append((F.col("_n") - F.size(kinds)).alias(f"{m}__missing"))
    counts = staged.select("source_file", *per_file).dropDuplicates(["source_file"]).agg(
        *[F.sum(c).cast("long").alias(c) for c in
          [f"{m}__{k}" for m in DAILY_VARIABLES for k in ("number", "numeric_text", "junk_text", "null", "missing")]]
    )
    rows = ", ".join(
        f"'{m}', `{m}__number`, `{m}__numeric_text`, `{m}__junk_text`, `{m}__null`, `{m}__missing`"
        for m in DAILY_VARIABLES
    )
    return counts.select(
        F.expr(f"stack({len(DAILY_VARIABLES)}, {rows}) as (measure, numbers, numeric_text, junk_text, nulls, missing)")
    ).select(
        "measure", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ("numbers", "numeric_text", "junk_text", "nulls", "missing")]
    )


def revisions(silver: DataFrame) -> DataFrame:
    """How often each place-day was delivered and whether its values changed."""
    measures = F.struct("temp_max_celsius", "temp_min_celsius", "precipitation_mm", "wind_speed_max_kmh")
    return (
        silver.where(F.col("date").isNotNull())
        .groupBy("date", "city")
        .agg(
            F.count_distinct("source_file").cast("long").alias("n_files"),
            F.count_distinct(measures).cast("long").alias("n_versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .withColumn("revised", F.when(F.col("n_versions") > 1, F.lit(1)).otherwise(F.lit(0)))
    )


def first_and_final_values(silver: DataFrame) -> DataFrame:
    """Per place-day, the values of the first delivery (least file name) and of the
    final one (greatest), and how far the final minimum and maximum moved.

    ``min``/``max`` over a struct led by the file name pick whole versions with
    partial aggregation; within one file the measures break ties, NULL lowest.
    Copies of a file cannot change the result.
    """
    measures = ("temp_max_celsius", "temp_min_celsius", "precipitation_mm", "wind_speed_max_kmh")
    version = F.struct("source_file", *measures)
    agg = (
        silver.where(F.col("date").isNotNull())
        .groupBy("date", "city")
        .agg(F.count_distinct("source_file").cast("long").alias("n_files"),
             F.min(version).alias("_first"), F.max(version).alias("_final"))
    )
    short = {"temp_max_celsius": "temp_max", "temp_min_celsius": "temp_min",
             "precipitation_mm": "precipitation", "wind_speed_max_kmh": "wind_speed_max"}
    cols = ["date", "city", "n_files", F.col("_first.source_file").alias("first_file"),
            F.col("_final.source_file").alias("final_file")]
    for m in measures:
        cols += [F.col(f"_first.{m}").alias(f"first_{short[m]}"), F.col(f"_final.{m}").alias(f"final_{short[m]}")]
    cols += [
        (F.col("_final.temp_min_celsius") - F.col("_first.temp_min_celsius")).alias("temp_min_change"),
        (F.col("_final.temp_max_celsius") - F.col("_first.temp_max_celsius")).alias("temp_max_change"),
    ]
    return agg.select(*cols)


def approx_monthly_counts(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, exact silver rows and HyperLogLog++ estimates of distinct
    place-days and files. Sketches merge map-side, so cost does not grow with the
    number of distinct values. When ``silver`` carries ``pos`` (flattened copies of
    re-delivered files), rows are first made unique by (file, position) on the
    four narrow columns the counts need."""
    if "pos" in silver.columns:
        silver = silver.select("source_file", "pos", "date", "city").dropDuplicates(["source_file", "pos"])
    return (
        silver.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("silver_rows"),
            F.approx_count_distinct(F.struct("date", "city"), rsd).cast("double").alias("city_days_estimate"),
            F.approx_count_distinct("source_file", rsd).cast("double").alias("files_estimate"),
        )
    )


def quality_metrics(
    parsed_files: DataFrame, failed_attempts: DataFrame, as_of: str | dt.date = "2026-01-01"
) -> DataFrame:
    """Completeness, unit consistency, rejects and timeliness as (metric, subject, value).

    Days with a malformed date count toward ``rejected_rows`` only. Every file is reduced to
    its counts where it is parsed; ``parsed_files`` may hold copies, which are removed from
    these narrow rows, so neither bodies nor days are shuffled.
    """
    daily, units = F.col("doc")["daily"], F.col("doc")["daily_units"]

    def day(text: Column, i: Column) -> Column:
        missing = [coerce_measure(F.get(daily[m], i)).isNull().alias(c) for m, c in MEASURE_COLUMNS.items()]
        return F.struct(
            (date_status(text) != "malformed").alias("accepted"), parse_iso_date(text).alias("date"), *missing
        )

    def number(test: Callable[[Column], Column]) -> Column:
        return F.when(F.col("_days").isNotNull(), F.size(F.filter("_days", test)))

    def missing(measure: str) -> Column:
        return number(lambda d: d["accepted"] & d[measure])

    odd_unit = {m: (F.col("parsed") == 1) & ~F.coalesce(units[m] == F.lit(u), F.lit(False)) for m, u in EXPECTED_UNITS.items()}
    # The days are built in a step of their own, so that each cell is read once.
    files = parsed_files.select(
        "source_file", "parsed", *[odd.alias(f"_units_{m}") for m, odd in odd_unit.items()],
        F.transform(daily["time"], day).alias("_days"),
    )
    files = files.select(
        "source_file", "parsed", *[f"_units_{m}" for m in EXPECTED_UNITS],
        number(lambda d: d["accepted"]).alias("_rows"),
        number(lambda d: ~d["accepted"]).alias("_rejected"),
        *[missing(c).alias(f"_null_{c}") for c in MEASURE_COLUMNS.values()],
        F.array_max(F.transform("_days", lambda d: d["date"])).alias("_max_date"),
    ).dropDuplicates(["source_file"])
    totals = files.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", "_rejected", *(f"_null_{c}" for c in MEASURE_COLUMNS.values()))],
        F.max("_max_date").alias("_max_date"),
        F.count_if(F.col("parsed") == 0).alias("_unparsable"),
        *[F.count_if(f"_units_{m}").alias(f"_units_{m}") for m in EXPECTED_UNITS],
    )
    failed = failed_attempts.select(F.count(F.lit(1))).scalar()
    one = totals.select(
        *[F.try_divide(F.col(f"_null_{c}"), F.col("_rows")).alias(f"null_fraction|{c}") for c in MEASURE_COLUMNS.values()],
        F.col("_rejected").cast("double").alias("rejected_rows|all"),
        F.datediff(F.lit(str(as_of)).cast("date"), F.col("_max_date")).cast("double").alias("days_behind|all"),
        *[F.col(f"_units_{m}").cast("double").alias(f"nonstandard_units|{m}") for m in EXPECTED_UNITS],
        F.col("_unparsable").cast("double").alias("unparsable_files|all"),
        failed.cast("double").alias("failed_fetches|all"),
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in one.columns)
    return one.select(F.expr(f"stack({len(one.columns)}, {pairs}) as (_name, value)")).select(
        F.split("_name", r"\|").getItem(0).alias("metric"),
        F.split("_name", r"\|").getItem(1).alias("subject"),
        F.col("value").cast("double").alias("value"),
    )


def failed(attempts: DataFrame) -> DataFrame:
    return attempts.where(~succeeded())
