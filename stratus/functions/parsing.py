"""Text to typed values: measures, ISO dates and snapshot file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.config import FILE_MARKER, FILE_STAMP_FORMAT

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional surrounding white space.
NUMERAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Exactly four, two and two ASCII digits separated by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MAX_FINITE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(text: Column | str) -> Column:
    """True when ``text`` is a decimal numeral (see :data:`NUMERAL_PATTERN`)."""
    return _col(text).rlike(NUMERAL_PATTERN)


def coerce_measure(text: Column | str) -> Column:
    """Measure text to a double.

    A decimal numeral gives its value; NaN, infinities, overflow, any other text
    (``1d``, ``n/a``, a Unicode minus, ...) and NULL give NULL. Spark's own cast
    would accept ``1d`` and ``NaN``, so the text is screened first. The result is
    never NaN, so comparisons downstream behave like the three-valued logic of SQL.
    """
    t = _col(text)
    value = t.try_cast("double")  # white space around a numeral is ignored
    return F.when(is_numeral(t) & (F.abs(value) <= F.lit(_MAX_FINITE)), value)


def finite(value: Column | str) -> Column:
    """``value``, or NULL where it is NaN or infinite."""
    v = _col(value)
    return F.when(F.abs(v) <= F.lit(_MAX_FINITE), v)


def parse_iso_date(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text naming a real calendar day to a date, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def date_status(text: Column | str) -> Column:
    """``'ok'``, ``'missing'`` (NULL or empty text) or ``'malformed'`` (anything else)."""
    t = _col(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(parse_iso_date(t).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def city_from_file(source_file: Column | str) -> Column:
    """City key of a snapshot file: the name without a final ``.json``, cut before
    the first ``_weather_`` (the whole stem when the marker is absent)."""
    stem = F.regexp_replace(_col(source_file), r"\.json$", "")
    return F.substring_index(stem, FILE_MARKER, 1)


def snapshot_name(city: Column | str, run_ts: Column | str) -> Column:
    """``<city>_weather_<yyyy-MM-ddTHH-mm-ss>.json``; one stamp names a whole run."""
    return F.concat(
        _col(city), F.lit(FILE_MARKER), F.date_format(_col(run_ts), FILE_STAMP_FORMAT), F.lit(".json")
    )
