"""Dirty replies: parse status, flattening rules, validation and the coercion audit."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus.operators import audit
from stratus.sources import schemas
from stratus.sources.snapshots import envelope, flatten_days, parse_payload, stored_files
from tests import sample

RUN = dt.datetime(2025, 5, 1, 6, 0, 0)


def snap(spark, docs):
    rows = []
    for i, (name, body) in enumerate(docs):
        rows.append((name, i, RUN, RUN, "2025-04-24", "2025-05-01", 200, None, body, RUN + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def doc(daily, units=None):
    return json.dumps({
        "latitude": 1.5, "longitude": 2.5, "timezone": "UTC", "elevation": 3.0, "utc_offset_seconds": 0,
        "daily_units": units or {"time": "iso8601", "temperature_2m_max": "\\u00b0C".encode().decode("unicode_escape"),
                                 "temperature_2m_min": "°C", "precipitation_sum": "mm", "wind_speed_10m_max": "km/h"},
        "daily": daily,
    })


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up replies for the test, including deliberately broken JSON and junk values.
    docs = [
        ("mixed_weather_2025-05-01T06-00-00.json", doc({
            "time": ["2025-04-25", "2025-04-26", "2025-04-27", "2025-04-28", "2025-04-29", "2025-04-30"],
            "temperature_2m_max": [1.5, "2.5", "bad", None, "NaN", "1d"],
            "temperature_2m_min": [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 9.9],
            "precipitation_sum": [1.0, 2.0],
            "wind_speed_10m_max": [1.0, 1.0, 1.0, 1.0, 1.0, 1.0]})),
        ("nodaily_weather_2025-05-01T06-00-00.json", json.dumps({"latitude": 1.0, "longitude": 1.0})),
        ("broken_weather_2025-05-01T06-00-00.json", '{"latitude": 1.0, "daily": {"time": ["2025-'),
        ("dates_weather_2025-05-01T06-00-00.json", doc({
            "time": ["junk", "2025-02-30", "03/04/2025", "", None, "2025-04-01", "2025-04-01"],
            "temperature_2m_max": [1, 2, 3, 4, 5, 6, 7],
            "temperature_2m_min": [1, 2, 3, 4, 5, 6, 7],
            "precipitation_sum": [1, 2, 3, 4, 5, 6, 7],
            "wind_speed_10m_max": [1, 2, 3, 4, 5, 6, 7]})),
        ("units_weather_2025-05-01T06-00-00.json", doc({"time": ["2025-04-01"], "temperature_2m_max": [50.0],
                                                         "temperature_2m_min": [40.0], "precipitation_sum": [0.1],
                                                         "wind_speed_10m_max": [3.0]},
                                                        units={"temperature_2m_max": "°F", "temperature_2m_min": "°F",
                                                               "precipitation_sum": "inch", "wind_speed_10m_max": "mph"})),
    ]
    files = stored_files(snap(spark, docs + docs[:1]))
    return parse_payload(files)


def test_parse_status_and_envelope(dirty):
    env = {r.source_file.split("_")[0]: r for r in envelope(dirty).collect()}
    assert len(env) == 5
    assert env["broken"].parsed == 0 and env["broken"].latitude is None and env["broken"].units_ok is None
    assert env["nodaily"].parsed == 1 and env["nodaily"].n_days is None and env["nodaily"].units_ok == 0
    assert env["mixed"].n_days == 6 and env["mixed"].units_ok == 1
    assert env["units"].units_ok == 0


def test_flatten_rules(dirty):
    rows = flatten_days(dirty).where(F.col("city") == "mixed").orderBy("pos").collect()
    assert len(rows) == 6
    assert [r.temp_max_celsius for r in rows] == [1.5, 2.5, None, None, None, None]
    assert [r.precipitation_mm for r in rows] == [1.0, 2.0, None, None, None, None]
    assert all(r.temp_min_celsius == 0.0 for r in rows)
    assert rows[0].temp_range_celsius == 1.5 and rows[2].temp_range_celsius is None


def test_dates_quarantined_and_repeats_kept(dirty):
    rows = flatten_days(dirty).where(F.col("city") == "dates").collect()
    status = sorted((r.date_text if r.date_text is not None else "<null>", r.date_status) for r in rows)
    assert status.count(("2025-04-01", "ok")) == 2
    assert ("", "missing") in status and ("<null>", "missing") in status
    assert sum(1 for _, s in status if s == "malformed") == 3


def test_validation_problems_and_strict_mode(dirty):
    problems = {(r.source_file.split("_")[0], r.problem) for r in audit.validation_problems(dirty).collect()}
    assert ("broken", "unparsable") in problems
    assert not any(f == "broken" and p != "unparsable" for f, p in problems)
    assert ("nodaily", "no_daily") in problems
    assert ("mixed", "short_array") in problems and ("mixed", "long_array") in problems
    assert ("dates", "malformed_date") in problems and ("dates", "repeated_date") in problems
    assert ("units", "nonstandard_unit") in problems
    assert not any(f == "mixed" and p == "nonstandard_unit" for f, p in problems)
    with pytest.raises(ValueError, match="failed validation"):
        audit.assert_valid(audit.validation_problems(dirty))
    audit.assert_valid(audit.validation_problems(dirty.where(F.col("city") == "none")))


def test_coercion_audit_counts_every_position(dirty):
    got = {r.measure: r for r in audit.coercion_audit(dirty).collect()}
    tmax = got["temperature_2m_max"]
    # mixed: 1.5 number, "2.5" text, "bad"/"NaN"/"1d" junk, null; dates: 7 numbers; units: 1 number
    assert (tmax.numbers, tmax.numeric_text, tmax.junk_text, tmax.nulls, tmax.missing) == (9, 1, 3, 1, 0)
    precip = got["precipitation_sum"]
    assert precip.missing == 4
    for r in got.values():
        assert r.numbers + r.numeric_text + r.junk_text + r.nulls + r.missing == 6 + 7 + 1


def test_every_quality_metric(dirty, spark):
    failed = spark.createDataFrame([(1,), (2,)], "attempt int")
    rows = audit.quality_metrics(dirty, failed, as_of="2025-05-10").collect()
    # Stored rows: 6 of "mixed", 4 of "dates" (3 more are malformed) and 1 of "units".
    # "nodaily" names no units, "units" names others.
    assert {(r.metric, r.subject): r.value for r in rows} == {
        ("null_fraction", "temp_max_celsius"): 4 / 11,
        ("null_fraction", "temp_min_celsius"): 0.0,
        ("null_fraction", "precipitation_mm"): 4 / 11,
        ("null_fraction", "wind_speed_max_kmh"): 0.0,
        **{("nonstandard_units", m): 2.0 for m in (
            "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "wind_speed_10m_max")},
        ("rejected_rows", "all"): 3.0,
        ("unparsable_files", "all"): 1.0,
        ("failed_fetches", "all"): 2.0,
        ("days_behind", "all"): 10.0,
    }
    assert len(rows) == 12


def test_sample_replies_parse_cleanly(spark):
    files = parse_payload(stored_files(spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS)))
    assert audit.validation_problems(files).count() == 0


def test_mistyped_fields_lose_only_themselves(spark):
    body = ('{"latitude": 1.5, "utc_offset_seconds": 3600, "daily": {"time": ["2025-01-01"], '
            '"temperature_2m_max": [4], "temperature_2m_min": [1]}}')
    bodies = {  # made-up replies: latitude, offset, days and minimum that must survive
        body: (1, 1.5, 3600, 1, [1.0]),
        body.replace("1.5", '"n/a"'): (1, None, 3600, 1, [1.0]),
        body.replace("3600", "3600.0"): (1, 1.5, 3600, 1, [1.0]),
        body.replace("[4]", "4"): (1, 1.5, 3600, 1, [1.0]),
        '{"latitude": 1.5, "daily": []}': (1, 1.5, None, None, []),
        '{"latitude": 9, "daily": 1, ' + body[1:]: (1, 1.5, 3600, 1, [1.0]),
        f"{body}]": (0, None, None, None, []),
        f"{body}] {{}}": (0, None, None, None, []),
        f"{body} {body}": (0, None, None, None, []),
        f"{body},{body}": (0, None, None, None, []),
        body[:40]: (0, None, None, None, []),
    }
    files = spark.createDataFrame([(str(i), "x", b) for i, b in enumerate(bodies)], "source_file string, city string, payload string")
    parsed = parse_payload(files)
    seen = {r.source_file: r for r in envelope(parsed).collect()}
    minima = {}
    for r in flatten_days(parsed).collect():
        minima.setdefault(r.source_file, []).append(r.temp_min_celsius)
    for i, expected in enumerate(bodies.values()):
        r = seen[str(i)]
        assert (r.parsed, r.latitude, r.utc_offset_seconds, r.n_days, minima.get(str(i), [])) == expected, i


def test_one_odd_text_changes_no_other_value_of_its_file(spark):
    """Made-up replies: the same days once with plain texts only and once beside odd ones."""
    plain = ["1.5", " 2 ", "-0.0", "1e999", "", None, "1,5", ".", "+.5", "7.", "3\n", "1 2"]
    odd = ["1d", "0x1p3", "NaN", "Infinity", "−1", "4f", "\u00015"]
    days = ["2025-04-01", "", None, "2025-04-01,2025-04-02", "2025-02-30", "2025-04-01,"]
    loose = ["2025-4-1", "2025", " 2025-04-01", "2025-04-01T00", "2025-04-01\n"]
    files = {
        "plain": {"time": (days * 2), "temperature_2m_max": plain},
        "odd": {"time": days * 2 + loose + ["2025-04-03"] * 2, "temperature_2m_max": plain + odd + ["9"]},
        "short": {"time": ["2025-04-01", "2025-04-02"], "temperature_2m_max": ["1"], "precipitation_sum": [1, 2, 3]},
        "none": {"time": [], "temperature_2m_max": [1]},
    }
    parsed = parse_payload(stored_files(snap(spark, [(f"{n}_weather_x.json", doc(d)) for n, d in files.items()])))
    found = {}
    for r in flatten_days(parsed).orderBy("source_file", "pos").collect():
        found.setdefault(r.city, []).append((r.date and str(r.date), r.date_status, r.temp_max_celsius, r.precipitation_mm))
    numbers = [1.5, 2.0, -0.0, None, None, None, None, None, 0.5, 7.0, 3.0, None]
    dates = [("2025-04-01", "ok"), (None, "missing"), (None, "missing")] + [(None, "malformed")] * 3
    same = [(*date, number, None) for date, number in zip(dates * 2, numbers)]
    assert found["plain"] == same and str(found["plain"][2][2]) == "-0.0"
    assert found["odd"][:12] == same
    assert found["odd"][12:] == [(None, "malformed", None, None)] * 5 + [("2025-04-03", "ok", None, None)] * 2
    assert found["short"] == [("2025-04-01", "ok", 1.0, 1.0), ("2025-04-02", "ok", None, 2.0)]
    assert "none" not in found
    assert [r.pos for r in flatten_days(parsed, every_file=True).where("city = 'none'").collect()] == [None]


def test_a_long_file_is_flattened_whole(spark):
    days = {"time": ["2025-04-01"] * 50_000, "temperature_2m_max": [1.5] * 50_000}
    rows = flatten_days(parse_payload(stored_files(snap(spark, [("long_weather_x.json", doc(days))]))))
    assert rows.where("date_status = 'ok' and temp_max_celsius = 1.5").select("pos").distinct().count() == 50_000
