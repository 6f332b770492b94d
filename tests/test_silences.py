"""Silence alerts: any order of arrival, restarts, alerts before the next report."""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stratus.plans import live
from stratus.plans import reference_sql as sql
from stratus.sources import schemas
from stratus.streaming.refresh import snapshot_stream
from stratus.streaming.silences import read_alerts, store_alerts, with_reports
from tests.compare import assert_same_rows, duck, rows_of


@given(st.lists(st.lists(st.integers(0, 200), max_size=6), max_size=12))
def test_spells_do_not_depend_on_the_order_of_reports(batches):
    spells = []
    for batch in batches:
        spells = with_reports(spells, np.array(batch, np.int64), 5)
    times = sorted({t for batch in batches for t in batch})
    expected = []
    for time in times:
        if expected and time - expected[-1] <= 5:
            expected[-1] = time
        else:
            expected += [time, time]
    assert spells == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, dataset):
    got = live.silence_alerts(spark, f"{data_root}/{dataset}")
    cols, expected = duck(f"{data_root}/{dataset}", sql.SILENCE_ALERTS_SQL)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


def attempt(location, day, ok=True):
    """A made-up fetch attempt."""
    run = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
    return (f"{location}_weather_{run:%Y-%m-%dT%H-%M-%S}.json", location, run, run, "2025-01-01", "2025-01-01",
            200 if ok else 500, None, "{}" if ok else None, run)


def test_alerts_come_and_go_over_restarts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "alerts")

    def arrive(*rows):
        spark.createDataFrame(rows, schemas.SNAPSHOTS).coalesce(1).write.mode("append").parquet(landing)
        store_alerts(snapshot_stream(spark, landing), root)
        def days(time):
            return time and (time - dt.datetime(2025, 1, 1)).total_seconds() / 86400

        return {(r.location_id, days(r.silent_since), days(r.resumed_at)) for r in read_alerts(spark, root).collect()}

    assert arrive(attempt(1, 0), attempt(2, 0)) == set()
    assert arrive(attempt(2, 3)) == set()
    # Location 1 is silent for over three days as soon as any location is tried later.
    assert arrive(attempt(2, 4, ok=False)) == {(1, 0, None)}
    assert arrive(attempt(1, 20)) == {(1, 0, 20), (2, 3, None)}
    # Late reports split a silence, then close part of it.
    assert arrive(attempt(1, 8)) == {(1, 0, 8), (1, 8, 20), (2, 3, None)}
    assert arrive(attempt(1, 3), attempt(1, 5.5)) == {(1, 8, 20), (2, 3, None)}
    store_alerts(snapshot_stream(spark, landing), root)
    assert read_alerts(spark, root).count() == 2


def test_any_order_gives_the_same_alerts(spark, tmp_path):
    rng = random.Random(2)
    rows = [attempt(rng.randint(1, 4), rng.randint(0, 90), rng.random() < 0.8) for _ in range(80)]
    results = []
    for name in "ab":
        rng.shuffle(rows)
        for part in range(4):
            spark.createDataFrame(rows[part::4], schemas.SNAPSHOTS).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        store_alerts(snapshot_stream(spark, str(tmp_path / name)), str(tmp_path / f"alerts-{name}"))
        results.append(rows_of(read_alerts(spark, str(tmp_path / f"alerts-{name}"))))
    assert_same_rows(*results)
    assert results[0]
