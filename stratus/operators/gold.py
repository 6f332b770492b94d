"""The analysis-ready city-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.config import GOLD_COLUMNS
from stratus.functions.calendar import add_calendar
from stratus.functions.flags import add_flags
from stratus.operators.dedup import latest_per_key


def enrich(latest: DataFrame, *more: str) -> DataFrame:
    """Adds the eight threshold indicators and three calendar columns to rows that
    are already one per (date, city), and projects the gold columns in order, then
    ``more`` columns of the rows."""
    return add_calendar(add_flags(latest)).select(*GOLD_COLUMNS, *more)


def city_day_table(silver: DataFrame) -> DataFrame:
    """Silver history to gold: newest version per (date, city), then indicators."""
    return enrich(latest_per_key(silver))
