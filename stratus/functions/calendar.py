"""Calendar columns of an observation day and the request window of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.config import LOOKBACK_DAYS


def day_of_week(date: Column) -> Column:
    """Full English weekday name; NULL for a NULL date."""
    return F.date_format(date, "EEEE")


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (a NULL date gives 0). ``weekday`` counts Monday as 0."""
    return F.when(F.weekday(date).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {"day_of_week": day_of_week(d), "is_weekend": is_weekend(d), "day_of_month": F.dayofmonth(d)}
    )


def lookback_window(as_of: Column | str | dt.date, days: int = LOOKBACK_DAYS) -> tuple[Column, Column]:
    """(start_date, end_date) as ISO text for a window of ``days`` days ending on ``as_of``.

    Real calendar arithmetic, so windows cross month and year ends correctly.
    """
    if isinstance(as_of, (str, dt.date)):
        end = F.lit(str(as_of)).cast("date")
    else:
        end = as_of.cast("date")
    start = F.date_sub(end, days - 1)
    return F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd")
