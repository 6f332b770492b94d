"""Snapshot-side queries against their DuckDB reference SQL over the same tables."""

import pytest

from stratus.plans import bronze, layers
from stratus.plans import reference_sql as sql
from tests.compare import assert_same_rows, duck, rows_of

CASES = [
    (bronze.snapshot_silver, sql.BRONZE_TO_SILVER_SQL),
    (bronze.bronze_scan, sql.BRONZE_SCAN_SQL),
    (bronze.unit_consistency, sql.UNIT_CONSISTENCY_SQL),
    (bronze.snapshot_revisions, sql.SNAPSHOT_REVISIONS_SQL),
    (bronze.city_day_changes, sql.CITY_DAY_CHANGES_SQL),
    (bronze.fetch_errors, sql.FETCH_ERRORS_SQL),
    (bronze.fetch_outcomes_by_run, sql.FETCH_OUTCOMES_BY_RUN_SQL),
    (bronze.location_fetch_health, sql.LOCATION_FETCH_HEALTH_SQL),
    (bronze.coordinate_drift, sql.COORDINATE_DRIFT_SQL),
    (bronze.request_plan, sql.REQUEST_PLAN_SQL),
    (bronze.out_of_order_landings, sql.OUT_OF_ORDER_LANDINGS_SQL),
    (bronze.combined_gold, sql.COMBINED_GOLD_SQL),
    (bronze.backfill_plan, sql.BACKFILL_PLAN_SQL),
]

STORED = [
    (layers.full_refresh, sql.FULL_REFRESH_SQL),
    (layers.refresh_date_range, sql.REFRESH_DATE_RANGE_SQL),
    (layers.bronze_to_silver, sql.BRONZE_TO_SILVER_SQL),
    (layers.unit_repair, sql.UNIT_REPAIR_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, dataset, query, reference):
    tables_dir = f"{data_root}/{dataset}"
    got = query(spark, tables_dir)
    cols, expected = duck(tables_dir, reference)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


@pytest.mark.parametrize("query,reference", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_layers_match_reference_sql(spark, data_root, query, reference):
    tables_dir = f"{data_root}/odd"
    got = query(spark, tables_dir)
    cols, expected = duck(tables_dir, reference)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)
