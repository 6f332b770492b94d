"""Readers of the raw tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.sources import schemas

_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "snapshots": schemas.SNAPSHOTS,
    "daily_reports": schemas.DAILY_REPORTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table (``locations``, ``snapshots`` or ``daily_reports``) of ``tables_dir``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots")


def daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_reports")
