"""Column functions on edge-case values built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions import (
    add_calendar, add_flags, city_from_file, coerce_measure, date_status, lookback_window,
    parse_iso_date, percent_label, snapshot_name,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_coerce_measure(spark):
    values = ["1.5", "2.5", "bad", None, "NaN", "1d", " 4.2 ", "1e1", "-3.0", "−3.0", "", "n/a", "-",
              "8.100000000000001", "+.5", "1e400", "Infinity", "-0.0", "5."]
    got = one_col(spark, values, coerce_measure)
    assert got[:4] == [1.5, 2.5, None, None]
    assert got[4:6] == [None, None]
    assert got[6:9] == [4.2, 10.0, -3.0]
    assert got[9:13] == [None, None, None, None]
    assert got[13] == 8.100000000000001
    assert got[14] == 0.5
    assert got[15:17] == [None, None]
    assert got[17] == 0.0 and str(got[17]) == "-0.0"
    assert got[18] == 5.0


def test_parse_iso_date_and_status(spark):
    values = ["2025-02-28", "2025-02-30", "2025/03/04", "junk", "31-12-2025", "", None, "2024-02-29", " 2025-01-01",
              "2025-01-01\n"]
    assert one_col(spark, values, parse_iso_date) == [
        dt.date(2025, 2, 28), None, None, None, None, None, None, dt.date(2024, 2, 29), None, None]
    assert one_col(spark, values, date_status) == [
        "ok", "malformed", "malformed", "malformed", "malformed", "missing", "missing", "ok", "malformed", "malformed"]


def test_city_from_file(spark):
    names = ["new york_weather_2026-01-12T07-00-00.json", "a+b_weather_2026-01-12T07-00-00.json",
             "plain.json", "x_weather_y_weather_z.json", "Port Karévell _weather_2025-01-01T00-00-00.json"]
    assert one_col(spark, names, city_from_file) == ["new york", "a+b", "plain", "x", "Port Karévell "]


def test_snapshot_name(spark):
    df = spark.createDataFrame([("new york", dt.datetime(2026, 1, 12, 7, 0, 0))], "c string, t timestamp_ntz")
    assert df.select(snapshot_name("c", "t")).first()[0] == "new york_weather_2026-01-12T07-00-00.json"


@pytest.mark.parametrize("as_of,start", [("2026-03-03", "2026-02-24"), ("2025-07-01", "2025-06-24"),
                                         ("2025-01-05", "2024-12-29")])
def test_lookback_window_crosses_month_and_year(spark, as_of, start):
    s, e = lookback_window(as_of)
    row = spark.range(1).select(s, e).first()
    assert (row[0], row[1]) == (start, as_of)


def test_percent_label_halves_to_even(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (3, 8), (1, 2), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(percent_label(F.col("a") / F.col("b"))).collect()]
    assert got == ["12%", "67%", "38%", "50%", "0%"]


def test_flag_thresholds_and_nulls(spark):
    rows = [
        (0.0, 20.0, 15.0, 0.0, 30.0),     # on every threshold: all flags 0 except none
        (-10.0, 20.1, 30.1, 10.1, 30.1),  # freezing, hot, extreme, heavy rain, windy
        (1.1, 16.1, 16.1 - 1.1, 5.0, None),
        (None, None, None, None, None),
        (-0.5, 1.0, 1.5, 5.1, 0.0),
    ]
    df = spark.createDataFrame(rows, "temp_min_celsius double, temp_max_celsius double, "
                                     "temp_range_celsius double, precipitation_mm double, wind_speed_max_kmh double")
    out = [r.asDict() for r in add_flags(df).collect()]
    flags = ["is_cold_day", "is_hot_day", "is_freezing", "extreme_temp_range",
             "is_rainy_day", "is_wet_day", "is_heavy_rain", "is_windy_day"]
    assert [out[0][f] for f in flags] == [0, 0, 0, 0, 0, 0, 0, 0]
    assert [out[1][f] for f in flags] == [1, 1, 1, 1, 1, 1, 1, 1]
    assert out[2]["extreme_temp_range"] == 1 and out[2]["is_wet_day"] == 0 and out[2]["is_rainy_day"] == 1
    assert [out[3][f] for f in flags] == [0] * 8
    assert out[4]["is_cold_day"] == 1 and out[4]["is_freezing"] == 0 and out[4]["is_wet_day"] == 1
    for r in out:
        assert r["is_heavy_rain"] <= r["is_wet_day"] <= r["is_rainy_day"]
        assert r["is_freezing"] <= r["is_cold_day"]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 28),), (dt.date(2026, 3, 30),), (None,)], "date date")
    rows = add_calendar(df).collect()
    assert (rows[0].day_of_week, rows[0].is_weekend, rows[0].day_of_month) == ("Saturday", 1, 28)
    assert (rows[1].day_of_week, rows[1].is_weekend, rows[1].day_of_month) == ("Monday", 0, 30)
    assert (rows[2].day_of_week, rows[2].is_weekend, rows[2].day_of_month) == (None, 0, None)
