"""Fixed names and defaults of the weather workload."""

from __future__ import annotations

# Daily variables requested from the archive service, in request order.
DAILY_VARIABLES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
)

# Payload measure name -> silver column name (no unit conversion happens).
MEASURE_COLUMNS = {
    "temperature_2m_max": "temp_max_celsius",
    "temperature_2m_min": "temp_min_celsius",
    "precipitation_sum": "precipitation_mm",
    "wind_speed_10m_max": "wind_speed_max_kmh",
}

# Units the pipeline expects in a payload's daily_units object.
EXPECTED_UNITS = {
    "temperature_2m_max": "°C",
    "temperature_2m_min": "°C",
    "precipitation_sum": "mm",
    "wind_speed_10m_max": "km/h",
}

# The silver measures in tie-break order for choosing one row per place-day.
MEASURES = ("temp_max_celsius", "temp_min_celsius", "precipitation_mm", "wind_speed_max_kmh")

# Days in the lookback window ending on the run day, both ends included.
LOOKBACK_DAYS = 8

FILE_MARKER = "_weather_"
FILE_STAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"

SILVER_COLUMNS = (
    "date", "city", "latitude", "longitude", "timezone",
    "temp_max_celsius", "temp_min_celsius", "precipitation_mm", "wind_speed_max_kmh",
    "source_file", "temp_range_celsius",
)

FLAG_COLUMNS = (
    "is_cold_day", "is_hot_day", "is_freezing", "extreme_temp_range",
    "is_rainy_day", "is_wet_day", "is_heavy_rain", "is_windy_day",
)

GOLD_COLUMNS = (
    "date", "city", "latitude", "longitude",
    "temp_max_celsius", "temp_min_celsius", "temp_range_celsius",
    "precipitation_mm", "wind_speed_max_kmh",
    *FLAG_COLUMNS,
    "day_of_week", "is_weekend", "day_of_month",
)

SUMMARY_COLUMNS = (
    "date", "avg_temp_max_celsius", "avg_temp_min_celsius",
    "total_precipitation_mm", "max_wind_speed_kmh", "any_city_rainy", "any_city_cold",
)
