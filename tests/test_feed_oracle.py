"""Feed-side queries against their DuckDB reference SQL over the same tables."""

import pytest

from stratus.plans import feed
from stratus.plans import reference_sql as sql
from tests.compare import assert_same_rows, duck, rows_of

CASES = [
    (feed.silver_scan, sql.SILVER_SCAN_SQL),
    (feed.malformed_dates, sql.MALFORMED_DATES_SQL),
    (feed.latest_city_day, sql.LATEST_CITY_DAY_SQL),
    (feed.city_day_table_from_feed, sql.CITY_DAY_TABLE_SQL),
    (feed.daily_summary, sql.DAILY_SUMMARY_SQL),
    (feed.city_summary, sql.CITY_SUMMARY_SQL),
    (feed.summary_with_flags, sql.SUMMARY_WITH_FLAGS_SQL),
    (feed.monthly_city_climate, sql.MONTHLY_CITY_CLIMATE_SQL),
    (feed.city_temperature_records, sql.CITY_TEMPERATURE_RECORDS_SQL),
    (feed.wettest_days_top, sql.WETTEST_DAYS_TOP_SQL),
    (feed.freshness_by_city, sql.FRESHNESS_BY_CITY_SQL),
    (feed.missing_city_days, sql.MISSING_CITY_DAYS_SQL),
    (feed.rolling_7day_city, sql.ROLLING_7DAY_CITY_SQL),
    (feed.cold_spells, sql.COLD_SPELLS_SQL),
    (feed.heat_spells, sql.HEAT_SPELLS_SQL),
    (feed.flag_prevalence, sql.FLAG_PREVALENCE_SQL),
    (feed.run_report, sql.RUN_REPORT_SQL),
    (feed.lag1_autocorrelation, sql.LAG1_AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, dataset, query, reference):
    tables_dir = f"{data_root}/{dataset}"
    got = query(spark, tables_dir)
    cols, expected = duck(tables_dir, reference)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)
