"""Physical plans: partial limits and aggregates before shuffles, pushdown, no Python."""

from stratus.plans import bronze, feed
from stratus.sources import schemas
from stratus.sources.snapshots import flatten_days, parse_payload, stored_copies
from tests import sample


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_trims_before_the_shuffle(spark, small_dir):
    plan = plan_of(feed.latest_city_day(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_daily_summary_aggregates_map_side(spark, small_dir):
    plan = plan_of(feed.daily_summary(spark, small_dir))
    assert "partial_avg" in plan and "partial_max" in plan


def test_feed_scan_prunes_columns(spark, small_dir):
    plan = plan_of(feed.freshness_by_city(spark, small_dir))
    assert "ReadSchema: struct<date:string,city:string,latitude:double" in plan


def test_no_python_evaluation_outside_fetch_and_models(spark, small_dir):
    for df in (feed.city_day_table_from_feed(spark, small_dir), bronze.snapshot_silver(spark, small_dir),
               bronze.quality_report(spark, small_dir), bronze.out_of_order_landings(spark, small_dir)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_flatten_parses_each_payload_once(spark, small_dir):
    plan = plan_of(bronze.snapshot_silver(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_the_place_of_a_file_is_read_once_not_per_day(spark):
    files = stored_copies(spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS))
    per_day, per_file = plan_of(flatten_days(parse_payload(files))).split("Generate inline")
    assert "RLIKE(doc" in per_file and "_extract_latitude" not in per_day and "doc" not in per_day


def test_texts_are_screened_by_file_not_by_day(spark):
    files = stored_copies(spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS))
    per_day, per_file = plan_of(flatten_days(parse_payload(files))).split("Generate inline")
    assert "RLIKE" in per_file and "RLIKE" not in per_day and "cast(" not in per_day


def test_fetch_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(bronze.bronze_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(payload)]" in plan
