"""How much an archive covers as files land, without reading old files again.

For each month of landing a sketch remembers which place-days, and which cities, were seen.
Sketches merge, and merging one twice changes nothing, so what is stored is enough to go on
from. The exact row counts come from a list of the files already counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import parse_iso_date
from stratus.sources import storage
from stratus.sources.snapshots import parse_payload, stored_copies

#: Binary logarithm of a sketch's number of buckets: a standard error below 1 %.
BUCKETS = 14

_FILES = "source_file string, month date, n_rows long"
_SKETCHES = "month date, city_days binary, cities binary"


def add_landed(snapshots: DataFrame, root: str) -> None:
    """Counts the stored replies of ``snapshots`` that were not counted before.

    Copies of a file count once, in the month of the first. The sketches are written before
    the list of files: if a run breaks off between the two, the next one repeats only what
    changes nothing."""
    spark, files = snapshots.sparkSession, f"{root}/files"
    fresh = stored_copies(snapshots)
    if storage.exists(spark, files):
        fresh = fresh.join(spark.read.schema(_FILES).parquet(files).select("source_file"), "source_file", "left_anti")
    dates = F.filter(F.transform(F.col("doc")["daily"]["time"], parse_iso_date), lambda date: date.isNotNull())
    found = storage.saved(parse_payload(fresh).select("source_file", "city", "landed_at", dates.alias("dates")), "landed-dates")
    found = found.where(F.size("dates") > 0).withColumn("month", F.trunc("landed_at", "month"))
    seen = found.select("month", "city", F.explode("dates").alias("date"))
    sketches = seen.groupBy("month").agg(
        F.hll_sketch_agg(F.concat_ws(" ", "date", "city"), BUCKETS).alias("city_days"),
        F.hll_sketch_agg("city", BUCKETS).alias("cities"),
    )
    sketches.write.mode("append").parquet(f"{root}/sketches")
    counted = found.groupBy("source_file").agg(F.min("month").alias("month"), F.min(F.size("dates")).cast("long").alias("n_rows"))
    counted.write.mode("append").parquet(files)


def growth(spark: SparkSession, root: str) -> DataFrame:
    """``(month, new_rows, city_days_to_date, cities_to_date)`` for each month in which rows
    landed. Only one row per month goes through the running union."""
    rows = spark.read.schema(_FILES).parquet(f"{root}/files").groupBy("month").agg(F.sum("n_rows").alias("new_rows"))
    sketches = spark.read.schema(_SKETCHES).parquet(f"{root}/sketches").groupBy("month").agg(
        *(F.hll_union_agg(c).alias(c) for c in ("city_days", "cities"))
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def to_date(sketch: str):
        return F.hll_sketch_estimate(F.hll_union_agg(sketch).over(so_far)).cast("double").alias(f"{sketch}_to_date")

    return rows.join(sketches, "month").select("month", "new_rows", to_date("city_days"), to_date("cities"))
