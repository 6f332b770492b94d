"""Versions of the city-day table, what was known when, archive growth."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import growth
from stratus.operators.dedup import latest_per_key
from stratus.plans import history
from stratus.plans import reference_sql as sql
from stratus.plans.layers import build_silver
from stratus.sources import tables
from stratus.sources.snapshots import stored_files
from tests.compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", [
    (history.city_day_history, sql.CITY_DAY_HISTORY_SQL),
    (history.point_in_time_training, sql.POINT_IN_TIME_TRAINING_SQL),
], ids=["history", "training"])
def test_matches_reference_sql(spark, data_root, dataset, query, reference):
    got = query(spark, f"{data_root}/{dataset}")
    cols, expected = duck(f"{data_root}/{dataset}", reference)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


def test_history_grows_in_any_order_and_shows_any_past_state(spark, small_dir, tmp_path):
    snapshots = tables.snapshots(spark, small_dir)
    third = F.pmod(F.xxhash64("source_file", "landed_at"), F.lit(3))
    for part in (1, 0, 2, 1):
        history.extend_history(snapshots.where(third == part), str(tmp_path / "parts"))
    history.extend_history(snapshots, str(tmp_path / "whole"))
    parts, whole = (history.read_history(spark, str(tmp_path / name)) for name in ("parts", "whole"))
    assert_same_rows(rows_of(parts), rows_of(whole))
    for time in (dt.datetime(2025, 3, 9, 7, 30), dt.datetime(2025, 8, 1), dt.datetime(2027, 1, 1)):
        landed = stored_files(snapshots.where(F.col("landed_at") <= F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")))
        rebuilt = latest_per_key(build_silver(landed)[0])
        known = history.city_days_at(whole, time)
        assert_same_rows(rows_of(known), rows_of(rebuilt, known.columns))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_growth_is_close_to_exact_counts(spark, data_root, dataset):
    got = history.archive_growth(spark, f"{data_root}/{dataset}")
    cols, expected = duck(f"{data_root}/{dataset}", sql.ARCHIVE_GROWTH_SQL)
    assert got.columns == cols
    rows = {r[0]: r[1:] for r in rows_of(got)}
    assert rows.keys() == {r[0] for r in expected}
    for month, new, *exact in expected:
        assert rows[month][0] == new
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(rows[month][1:], exact))


def test_growth_adds_new_files_only(spark, small_dir, tmp_path):
    snapshots = tables.snapshots(spark, small_dir)
    early = F.col("landed_at") < F.lit("2025-06-10").cast("timestamp_ntz")
    for landed in (snapshots.where(early), snapshots, snapshots):
        growth.add_landed(landed, str(tmp_path / "steps"))
    growth.add_landed(snapshots, str(tmp_path / "once"))
    steps, once = (growth.growth(spark, str(tmp_path / name)) for name in ("steps", "once"))
    assert sorted(rows_of(steps)) == sorted(rows_of(once))
