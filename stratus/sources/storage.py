"""Where jobs keep their tables, and the layer writers.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
A session on a single machine may do without one and gets a folder of its own;
on a cluster a missing setting is an error, since executors cannot read each
other's local disks. Each job run takes a fresh folder, so nothing written earlier
is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@cache
def _single_machine_root() -> str:
    return tempfile.mkdtemp(prefix="stratus-")


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return _single_machine_root()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/stratus-runs/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh run folder and read back: later steps
    neither recompute it nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, order_by: list) -> None:
    """Replaces ``path`` with ``df`` as CSV: a header, the columns in their order, and
    rows globally sorted by ``order_by`` (range partitions keep the order across parts).

    NULL is written as an empty field and an empty string as ``""``, so the two
    stay apart on read; white space around text is kept; doubles are written in
    Java's shortest round-trip form.
    """
    (
        df.orderBy(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# An unquoted empty field is NULL and a quoted one ("") is empty text. The CSV
# reader reports an unquoted empty field as its null marker, so the marker is a
# control character that text fields never hold, and a quoted empty field stays "".
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def cluster_by(df: DataFrame, *cols: str, by_range: bool = False) -> DataFrame:
    """Groups rows by the first of ``cols``, the partition column of the write that
    follows, so that folders get few files, without giving any folder to one task alone.

    By default adaptive execution balances the tasks: it splits a large partition and
    merges small ones. With ``by_range`` rows are dealt in ranges of all ``cols``, at the
    cost of a sampling pass; many small folders are then still written in parallel.
    """
    if by_range:
        return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
    return df.hint("rebalance", F.col(cols[0]))


def write_partitioned(df: DataFrame, path: str, partition_col: str, dynamic: bool = True) -> None:
    """Parquet partitioned by ``partition_col``. With ``dynamic`` an overwrite replaces
    only the partitions present in ``df``; the rest of the table is untouched."""
    writer = df.write.mode("overwrite").partitionBy(partition_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def replace_partitions(rows: DataFrame, path: str, partition_col: str, touched: DataFrame) -> None:
    """Makes ``rows`` all that the ``touched`` partitions (a table of their values)
    hold: those without rows are emptied, all others stay as they are."""
    spark, gone = rows.sparkSession, []
    if exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(partition_col).distinct()
        stale = stored.join(touched, partition_col, "left_semi").join(rows.select(partition_col), partition_col, "left_anti")
        gone = [row[0] for row in stale.collect()]
    write_partitioned(rows, path, partition_col)
    for value in gone:
        partition = f"{path}/{partition_col}={value}"
        spark.createDataFrame([], rows.drop(partition_col).schema).write.mode("overwrite").parquet(partition)


def nulls_last(*cols: str) -> list:
    return [F.asc_nulls_last(c) for c in cols]
