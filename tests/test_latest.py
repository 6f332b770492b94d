"""Newest-version deduplication: rules and properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.operators.dedup import latest_per_key
from stratus.sources import schemas

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def row(date, city, tmax, source, tmin=0.0):
    return (date, city, 1.0, 2.0, "UTC", tmax, tmin, 0.0, 1.0, source,
            None if tmax is None or tmin is None else tmax - tmin)


def _order(r):
    return tuple((x is None, str(x)) for x in r)


def kept(spark, rows):
    df = spark.createDataFrame(rows, schemas.SILVER)
    return sorted((tuple(r) for r in latest_per_key(df).collect()), key=_order)


def test_newer_null_wins_and_old_only_dates_survive(spark):
    rows = [
        row(D1, "a", 5.0, "a_weather_2025-01-01T00-00-00.json"),
        row(D1, "a", None, "a_weather_2025-01-02T00-00-00.json"),
        row(D2, "a", 7.0, "a_weather_2025-01-01T00-00-00.json"),
    ]
    out = kept(spark, rows)
    assert len(out) == 2
    by_date = {r[0]: r for r in out}
    assert by_date[D1][5] is None
    assert by_date[D2][5] == 7.0


def test_null_dates_one_key_per_city_and_case_matters(spark):
    rows = [
        row(None, "a", 1.0, "f1"), row(None, "a", 2.0, "f2"),
        row(None, "A", 3.0, "f1"), row(D1, "a ", 4.0, "f1"),
    ]
    out = kept(spark, rows)
    assert len(out) == 3
    assert [r for r in out if r[1] == "a"][0][5] == 2.0


def test_ties_on_file_go_to_greatest_measures_null_lowest(spark):
    rows = [row(D1, "a", None, "f"), row(D1, "a", 3.0, "f"), row(D1, "a", 2.0, "f")]
    assert kept(spark, rows)[0][5] == 3.0
    rows = [row(D1, "a", 3.0, "f", tmin=None), row(D1, "a", 3.0, "f", tmin=-1.0)]
    assert kept(spark, rows)[0][6] == -1.0


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([D1, D2, None]),
        st.sampled_from(["a", "b", "B"]),
        st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 2.5, 10.0])),
        st.sampled_from(["f1", "f2", "f3"]),
    ),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.randoms())
def test_idempotent_order_free_and_matches_brute_force(spark, spec, rnd):
    rows = [row(d, c, t, f) for d, c, t, f in spec]
    once = kept(spark, rows)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    assert kept(spark, shuffled + rows) == once
    assert kept(spark, once) == once
    expected = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[9], r[5] is not None, r[5] if r[5] is not None else 0.0)
        if key not in expected or rank > expected[key][0]:
            expected[key] = (rank, r)
    assert sorted((v[1] for v in expected.values()), key=_order) == once


