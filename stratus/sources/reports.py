"""The flat delivery channel: rows already in the history layout, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import MEASURES, SILVER_COLUMNS
from stratus.functions.parsing import coerce_measure, date_status, parse_iso_date


def typed_reports(daily_reports: DataFrame) -> DataFrame:
    """Every feed row typed: ISO date, measures coerced, range derived.

    Adds ``date_text`` (the original text) and ``date_status`` so callers can
    split accepted rows from the quarantine. City, coordinates, time zone and file
    name pass through unchanged.
    """
    typed = daily_reports.select(
        parse_iso_date("date").alias("date"),
        "city",
        "latitude",
        "longitude",
        "timezone",
        *[coerce_measure(m).alias(m) for m in MEASURES],
        "source_file",
        F.col("date").alias("date_text"),
        date_status("date").alias("date_status"),
    )
    return typed.withColumn("temp_range_celsius", F.col("temp_max_celsius") - F.col("temp_min_celsius"))


def accepted(typed: DataFrame) -> DataFrame:
    """Rows whose date is valid or missing, in the silver column order."""
    return typed.where(F.col("date_status") != "malformed").select(*SILVER_COLUMNS)


def rejected(typed: DataFrame) -> DataFrame:
    """Rows quarantined for a malformed date, keeping the original text."""
    return typed.where(F.col("date_status") == "malformed").select(
        "source_file", "city", "date_text", F.lit("malformed_date").alias("reason")
    )


def silver_from_reports(daily_reports: DataFrame) -> DataFrame:
    """Silver rows of the flat feed: one per input row, exact repeats kept."""
    return accepted(typed_reports(daily_reports))
