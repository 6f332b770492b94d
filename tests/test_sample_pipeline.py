"""The three-city sample through every layer: replies -> silver -> city-day table -> summary."""

import pytest
from pyspark.sql import functions as F

from stratus.operators import aggregates
from stratus.operators.gold import city_day_table
from stratus.sources import schemas
from stratus.sources.snapshots import flatten_days, parse_payload, stored_files
from tests import sample


@pytest.fixture(scope="module")
def layers(spark):
    snaps = spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS)
    rows = flatten_days(parse_payload(stored_files(snaps)))
    silver = rows.where(F.col("date_status") != "malformed").drop("pos", "date_text", "date_status")
    gold = city_day_table(silver)
    return silver, gold, aggregates.daily_summary(gold)


def test_row_counts(layers):
    silver, gold, summary = layers
    assert (silver.count(), gold.count(), summary.count()) == (48, 24, 8)


def days_of_sample():
    return [(city, i, *(m[k][i] for k in ("min", "max", "precip", "wind"))) for city, m in sample.MEASURES.items() for i in range(8)]


def test_flag_totals(layers):
    days = days_of_sample()
    expected = {
        "is_cold_day": sum(low < 0 for _, _, low, *_ in days),
        "extreme_temp_range": sum(high - low > 15 for _, _, low, high, *_ in days),
        "is_rainy_day": sum(rain > 0 for *_, rain, _ in days),
        "is_heavy_rain": sum(rain > 10 for *_, rain, _ in days),
        "is_weekend": 2 * len(sample.MEASURES),
    }
    totals = layers[1].agg(*[F.sum(c).alias(c) for c in expected]).first().asDict()
    assert totals == expected


def test_summary_values(layers):
    summary = {str(r.date): r for r in layers[2].collect()}
    for i, day in enumerate(sample.DAYS):
        rows = [d for d in days_of_sample() if d[1] == i]
        r = summary[day]
        assert r.avg_temp_min_celsius == pytest.approx(sum(d[2] for d in rows) / 3)
        assert r.avg_temp_max_celsius == pytest.approx(sum(d[3] for d in rows) / 3)
        assert r.total_precipitation_mm == pytest.approx(sum(d[4] for d in rows))
        assert r.max_wind_speed_kmh == max(d[5] for d in rows)
        assert r.any_city_rainy == int(any(d[4] > 0 for d in rows))
        assert r.any_city_cold == int(any(d[2] < 0 for d in rows))


def test_report_rates(spark, layers):
    silver, gold, _ = layers
    r = aggregates.run_report(silver, gold).first()
    assert (r.rows_before, r.rows_after, r.n_cities) == (48, 24, 3)
    cold = sum(d[2] < 0 for d in days_of_sample())
    assert (r.cold_pct, r.rainy_pct, r.weekend_pct) == (f"{round(100 * cold / 24)}%", "33%", "25%")
    assert (str(r.first_date), str(r.last_date)) == (sample.DAYS[0], sample.DAYS[-1])


def test_gold_keeps_returned_coordinates(layers):
    gold = layers[1]
    row = gold.where((F.col("city") == "corriedale") & (F.col("date") == sample.DAYS[0])).first()
    assert (row.latitude, row.longitude) == sample.GRID["corriedale"]
    assert row.day_of_week == "Monday"
