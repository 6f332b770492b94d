"""Declared schemas of every input and layer. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

DAILY_REPORTS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("temp_max_celsius", T.StringType()),
    T.StructField("temp_min_celsius", T.StringType()),
    T.StructField("precipitation_mm", T.StringType()),
    T.StructField("wind_speed_max_kmh", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

# One reply of the archive service. Numbers are read as text on purpose: one quoted
# or junk value must not lose its neighbours, and the text of a JSON number is kept
# exactly (-0.0 stays negative zero).
PAYLOAD = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("generationtime_ms", T.StringType()),
    T.StructField("utc_offset_seconds", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("elevation", T.StringType()),
    T.StructField("daily_units", T.MapType(T.StringType(), T.StringType())),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.StringType())),
        T.StructField("wind_speed_10m_max", T.ArrayType(T.StringType())),
    ])),
])

SILVER = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("temp_max_celsius", T.DoubleType()),
    T.StructField("temp_min_celsius", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_speed_max_kmh", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("temp_range_celsius", T.DoubleType()),
])

GOLD = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temp_max_celsius", T.DoubleType()),
    T.StructField("temp_min_celsius", T.DoubleType()),
    T.StructField("temp_range_celsius", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_speed_max_kmh", T.DoubleType()),
    *[T.StructField(n, T.IntegerType()) for n in (
        "is_cold_day", "is_hot_day", "is_freezing", "extreme_temp_range",
        "is_rainy_day", "is_wet_day", "is_heavy_rain", "is_windy_day")],
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
])

SUMMARY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("avg_temp_max_celsius", T.DoubleType()),
    T.StructField("avg_temp_min_celsius", T.DoubleType()),
    T.StructField("total_precipitation_mm", T.DoubleType()),
    T.StructField("max_wind_speed_kmh", T.DoubleType()),
    T.StructField("any_city_rainy", T.IntegerType()),
    T.StructField("any_city_cold", T.IntegerType()),
])

REJECTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("succeeded", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("locations", T.LongType()),
    T.StructField("run_month", T.DateType()),
])
