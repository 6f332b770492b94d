"""Rank test, weekend intervals, range shifts and return levels."""

import datetime as dt

import numpy as np
import pytest

from stratus.operators.extremes import rain_return_levels
from stratus.operators.ranks import kruskal_wallis
from stratus.operators.resampling import weekend_effects
from stratus.operators.shifts import LEAST_DAYS, segments
from stratus.plans import bronze, feed
from stratus.plans import reference_sql as sql
from tests.compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rank_test_matches_reference_sql(spark, data_root, dataset):
    got = feed.rank_test_min_temp(spark, f"{data_root}/{dataset}")
    cols, expected = duck(f"{data_root}/{dataset}", sql.KRUSKAL_WALLIS_SQL)
    assert got.columns == [*cols, "p_value"]
    assert_same_rows(rows_of(got, cols), expected)


def test_rank_test_of_known_samples(spark):
    """Textbook case without ties: ranks 1-3, 4-6 and 7-9 give H = 7.2 and p = exp(-3.6)."""
    rows = [(float(v), "abc"[v // 3]) for v in range(9)]
    r = kruskal_wallis(spark.createDataFrame(rows, "v double, g string").repartition(4), "v", "g").first()
    assert (r.n_rows, r.n_groups, r.df) == (9, 3, 2)
    assert abs(r.h_statistic - 7.2) < 1e-12 and abs(r.p_value - np.exp(-3.6)) < 1e-12
    for same in ([(1.0, "a"), (1.0, "b")], [(1.0, "a"), (2.0, "a")], []):
        r = kruskal_wallis(spark.createDataFrame(same, "v double, g string"), "v", "g").first()
        assert r.h_statistic is None and r.p_value is None and r.n_rows == len(same)


def made_up_nights(cities, weeks, effect, seed, across_weeks=True):
    """Nights that follow the one before, warmer by ``effect`` at weekends. Unless they do so
    ``across_weeks``, each Monday starts anew."""
    rng, rows, first = np.random.default_rng(seed), [], dt.date(2025, 1, 6)
    for city in range(cities):
        level = 0.0
        for day in range(7 * weeks):
            level = 0.6 * level * (across_weeks or day % 7 > 0) + rng.normal()
            weekend = int(day % 7 > 4)
            rows.append((f"c{city}", first + dt.timedelta(day), round(level + effect * weekend, 3), weekend))
    return rows


NIGHTS = "city string, date date, temp_min_celsius double, is_weekend int"


@pytest.mark.parametrize("across_weeks,most", [(False, 0.98), (True, 1.0)])
def test_intervals_hold_the_true_effect_as_often_as_stated(spark, across_weeks, most):
    """Whole weeks are drawn as if independent. Where they are, 95 % of the intervals hold the
    effect. Warmth that lasts from Sunday to Monday makes the difference steadier than the
    draws show, so intervals are then too wide rather than too narrow."""
    found = weekend_effects(spark.createDataFrame(made_up_nights(600, 52, 1.5, 1, across_weeks), NIGHTS)).collect()
    held = np.mean([r.ci_low <= 1.5 <= r.ci_high for r in found])
    assert len(found) == 600 and 0.92 <= held <= most


def test_intervals_repeat_and_need_enough_weeks(spark):
    rows = made_up_nights(3, 25, 0, 2) + [("short", dt.date(2025, 1, 4), 1.0, 1), ("short", dt.date(2025, 1, 6), 2.0, 0)]
    rows += [("weekdays only", dt.date(2025, 1, 6) + dt.timedelta(7 * w), 1.0, 0) for w in range(30)]
    table = spark.createDataFrame(rows, NIGHTS)
    first, second = (sorted(rows_of(weekend_effects(t))) for t in (table, table.orderBy("temp_min_celsius").repartition(5)))
    assert first == second
    by_city = {r[0]: r[1:] for r in first}
    assert by_city["short"] == (2, -1.0, None, None) and by_city["weekdays only"] == (30, None, None, None)
    assert all(by_city[f"c{i}"][2] < by_city[f"c{i}"][1] < by_city[f"c{i}"][3] for i in range(3))


def cost_of(values, starts):
    ends = [*starts[1:], len(values)]
    penalty = np.mean(np.diff(values) ** 2) * np.log(len(values))
    return sum(((values[s:e] - values[s:e].mean()) ** 2).sum() for s, e in zip(starts, ends)) + penalty * (len(starts) - 1)


@pytest.mark.parametrize("seed", range(30))
def test_pruning_changes_no_split(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.normal(0, 3, 6), rng.integers(1, 30, 6))
    values = np.round(values + rng.normal(0, rng.choice([0, 0.5, 2]), len(values)), 1)
    assert segments(values) == segments(values, pruned=False)
    if len(values) >= 2 * LEAST_DAYS:
        # No single cut fewer, more or elsewhere is cheaper.
        best, starts = cost_of(values, segments(values)), segments(values)
        for other in ([s for s in starts if s != cut] for cut in starts[1:]):
            assert cost_of(values, other) >= best - 1e-6
        for cut in range(len(values)):
            other = sorted({*starts, cut})
            if min(np.diff([*other, len(values)])) >= LEAST_DAYS:
                assert cost_of(values, other) >= best - 1e-6


def test_segments_of_known_series():
    assert segments(np.array([5.0] * 40)) == [0]
    assert segments(np.array([5.0] * 7 + [9.0] * 6)) == [0]
    assert segments(np.array([5.0, 5.2] * 20 + [9.0, 9.2] * 20)) == [0, 40]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_segments_hold_each_value_once(spark, data_root, dataset):
    values = {}
    for r in bronze.combined_gold(spark, f"{data_root}/{dataset}").where("date is not null and temp_range_celsius is not null").collect():
        values.setdefault(r.city, {})[r.date] = r.temp_range_celsius
    spans = bronze.daily_range_shifts(spark, f"{data_root}/{dataset}").collect()
    assert {r.city for r in spans} == values.keys()
    for r in spans:
        own = [values[r.city].pop(d) for d in sorted(values[r.city]) if r.segment_start <= d <= r.segment_end]
        assert len(own) == r.n_days and abs(np.mean(own) - r.mean_range_celsius) < 1e-9
    assert not any(values.values())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_return_levels_match_reference_sql(spark, data_root, dataset):
    got = bronze.rain_return_levels(spark, f"{data_root}/{dataset}")
    cols, expected = duck(f"{data_root}/{dataset}", sql.RAIN_RETURN_LEVELS_SQL)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


def test_return_levels_of_a_known_distribution(spark):
    """20,000 made-up heavy days, one day in five, from shape 0.1 and scale 8."""
    rng, first = np.random.default_rng(1), dt.date(1800, 1, 1)
    excess = 8 / 0.1 * (1 - (1 - rng.random(20_000)) ** 0.1)
    rows = [("c", first + dt.timedelta(i), 0.0 if i % 5 else 10 + float(excess[i // 5]), int(i % 5 == 0)) for i in range(100_000)]
    rows += [("equal", first + dt.timedelta(i), 12.5, 1) for i in range(12)]
    found = {r.city: r for r in rain_return_levels(
        spark.createDataFrame(rows, "city string, date date, precipitation_mm double, is_heavy_rain int")).collect()}
    assert abs(found["c"].shape - 0.1) < 0.03 and abs(found["c"].scale - 8) < 0.3
    assert abs(found["c"].level_10y_mm - (10 + 80 * (1 - (730.5) ** -0.1))) < 1.5
    assert found["equal"].n_events == 12 and found["equal"].level_50y_mm is None
