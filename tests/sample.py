"""A small made-up sample of archive replies: three invented places over eight days.

Measures follow simple rules, so expected results can be worked out from them. Two runs
fetched the same window; both hold the same measures.
"""

from __future__ import annotations

import datetime as dt
import json

FIRST = dt.date(2026, 1, 5)
DAYS = [str(FIRST + dt.timedelta(days=i)) for i in range(8)]

#: Lowest temperature (°C), its step per day, rain (mm) every other day and wind (km/h).
RULES = {"alderby": (-6.0, 1.5, 2.0, 12.0), "brinmouth": (-2.0, 0.5, 12.0, 30.0), "corriedale": (1.0, -1.0, 0.0, 45.0)}

MEASURES = {
    city: {
        "min": [low + step * i for i in range(8)],
        "max": [low + step * i + 5 + 2 * i for i in range(8)],
        "precip": [rain * (i % 2) for i in range(8)],
        "wind": [wind + i for i in range(8)],
    }
    for city, (low, step, rain, wind) in RULES.items()
}

GRID = {city: (10.0 + i, 20.0 + i) for i, city in enumerate(RULES)}

RUNS = [dt.datetime(2026, 1, 12, 7, 0, 0), dt.datetime(2026, 1, 12, 8, 30, 0)]


def payload(city: str, units: dict | None = None, **overrides) -> str:
    lat, lon = GRID[city]
    m = MEASURES[city]
    doc = {
        "latitude": lat,
        "longitude": lon,
        "generationtime_ms": 1.0,
        "utc_offset_seconds": 0,
        "timezone": "Etc/UTC",
        "timezone_abbreviation": "UTC",
        "elevation": 100.0,
        "daily_units": units or {
            "time": "iso8601", "temperature_2m_max": "°C", "temperature_2m_min": "°C",
            "precipitation_sum": "mm", "wind_speed_10m_max": "km/h",
        },
        "daily": {
            "time": DAYS,
            "temperature_2m_max": m["max"],
            "temperature_2m_min": m["min"],
            "precipitation_sum": m["precip"],
            "wind_speed_10m_max": m["wind"],
        },
    }
    doc["daily"].update(overrides)
    return json.dumps(doc, indent=2)


def file_name(city: str, run: dt.datetime) -> str:
    return f"{city}_weather_{run.strftime('%Y-%m-%dT%H-%M-%S')}.json"


def snapshot_rows(runs=RUNS, cities=tuple(MEASURES)) -> list[tuple]:
    """Rows in the snapshots layout: one successful fetch per city and run."""
    rows = []
    for i, run in enumerate(runs):
        for j, city in enumerate(cities):
            landed = run + dt.timedelta(seconds=5 + j)
            rows.append((file_name(city, run), 1000 + j, run, run, DAYS[0], DAYS[-1],
                         200, None, payload(city), landed))
    return rows
