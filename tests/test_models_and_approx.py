"""Per-city models against numpy, approximate statistics against exact ones, and
the out-of-order detector against a brute-force pair search."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.operators import approx, audit, models

START = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def gold(spark):
    rng = np.random.default_rng(7)
    rows = []
    for c, n in (("a", 60), ("b", 40), ("c", 3)):
        tmin = 0.0
        for i in range(n):
            if c == "b" and i % 9 == 4:
                continue  # gaps break the consecutive-day pairs
            tmin = 0.6 * tmin + rng.normal(0, 3)
            tmax = tmin + 8 + rng.normal(0, 2)
            precip = max(0.0, rng.normal(1, 2))
            wind = abs(rng.normal(20, 5))
            rows.append((START + dt.timedelta(days=i), c, float(round(tmax, 1)), float(round(tmin, 1)),
                         float(round(precip, 1)), float(round(wind, 1))))
    rows.append((None, "a", 1.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, "date date, city string, temp_max_celsius double, temp_min_celsius double, "
                                       "precipitation_mm double, wind_speed_max_kmh double")


def test_ols_matches_numpy(gold):
    pdf = gold.toPandas()
    got = {r.city: r for r in models.next_day_min_temp_model(gold).collect()}
    assert set(got) == {"a", "b", "c"}
    pdf = pdf[pdf.date.notna()]
    nxt = pdf[["city", "date", "temp_min_celsius"]].copy()
    nxt["date"] = nxt["date"] - dt.timedelta(days=1)
    pairs = pdf.merge(nxt, on=["city", "date"], suffixes=("", "_next"))
    for city, grp in pairs.groupby("city"):
        x = np.column_stack([np.ones(len(grp))] + [grp[f].values for f in models.FEATURES])
        y = grp["temp_min_celsius_next"].values
        b, *_ = np.linalg.lstsq(x, y, rcond=None)
        row = got[city]
        assert row.n_pairs == len(grp)
        if len(grp) < models.MIN_PAIRS:
            continue
        assert [row.b0, row.b_min, row.b_max, row.b_precip, row.b_wind] == pytest.approx(list(b), abs=1e-8)
        assert row.rmse == pytest.approx(math.sqrt(np.mean((y - x @ b) ** 2)), abs=1e-8)
    assert got["c"].b0 is None and got["c"].rmse is None


def test_ar1_forecast_matches_closed_form(gold):
    out = models.ar1_forecast(gold, horizon=3).where("city = 'a'").orderBy("horizon").collect()
    pdf = gold.where("city = 'a' AND date IS NOT NULL").orderBy("date").toPandas()
    x, y = pdf.temp_min_celsius.values[:-1], pdf.temp_min_celsius.values[1:]
    weights = 0.5 ** (np.arange(len(x), 0, -1) / 30)
    phi = np.cov(x, y, aweights=weights)[0, 1] / np.cov(x, aweights=weights)
    a = np.average(y, weights=weights) - phi * np.average(x, weights=weights)
    last = pdf.temp_min_celsius.values[-1]
    for r in out:
        h = r.horizon
        assert r.temp_min_forecast == pytest.approx(a * (1 - phi ** h) / (1 - phi) + phi ** h * last, abs=1e-9)
        assert r.forecast_date == pdf.date.values[-1] + dt.timedelta(days=h)


def test_held_out_forecast_beats_the_overall_mean(gold):
    train = gold.where(F.col("date") < F.lit(START + dt.timedelta(days=50)))
    fc = models.ar1_forecast(train, horizon=1).where("city = 'a'").first()
    actual = gold.where((F.col("city") == "a") & (F.col("date") == fc.forecast_date)).first().temp_min_celsius
    mean = train.where("city = 'a'").agg(F.avg("temp_min_celsius")).first()[0]
    assert abs(fc.temp_min_forecast - actual) <= abs(mean - actual) + 3.0


def test_backtest_scores_held_out_days(gold):
    rows = {r.city: r for r in models.forecast_backtest(gold, horizon=5).collect()}
    a = rows["a"]
    assert a.n_scored == 5
    assert a.mae_min_model >= 0 and a.mae_min_persistence >= 0
    # On an autoregressive series the fitted model should not lose badly to persistence.
    assert a.mae_min_model <= a.mae_min_persistence * 1.5 + 1.0


def test_quartiles_within_rank_tolerance(gold):
    pdf = gold.where("temp_min_celsius IS NOT NULL").toPandas()
    for r in approx.quartiles_by(gold, "temp_min_celsius", "city").collect():
        vals = np.sort(pdf[pdf.city == r.city].temp_min_celsius.values)
        n = len(vals)
        assert r.n == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_counts_within_five_percent(spark):
    rows = [(START + dt.timedelta(days=i % 300), f"c{i % 57}", f"f{i % 911}") for i in range(20000)]
    silver = spark.createDataFrame(rows, "date date, city string, source_file string")
    exact = silver.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("date", "city").alias("cd"), F.count_distinct("source_file").alias("fd"))
    got = audit.approx_monthly_counts(silver).join(exact, "month").collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.city_days_estimate - r.cd) <= 0.05 * r.cd
        assert abs(r.files_estimate - r.fd) <= 0.05 * r.fd
