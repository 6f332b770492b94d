"""Stored layers: reading a folder of JSON replies, strict mode, date-window refresh."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratus.operators import aggregates
from stratus.operators.gold import city_day_table
from stratus.plans import layers
from stratus.sources import schemas, storage
from stratus.sources.snapshots import flatten_days, parse_payload, read_json_folder, stored_files
from tests import sample


def test_json_folder_names_cities_from_file_names(spark):
    folder = tempfile.mkdtemp(prefix="bronze-json-")
    run = sample.RUNS[0]
    for city, name in (("corriedale", "new york"), ("brinmouth", "a+b"), ("alderby", "plain")):
        file_name = sample.file_name(name, run) if name != "plain" else "plain.json"
        with open(os.path.join(folder, file_name), "w", encoding="utf-8") as fh:
            fh.write(sample.payload(city))
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a reply")
    files = read_json_folder(spark, folder)
    assert sorted(r.city for r in files.collect()) == ["a+b", "new york", "plain"]
    rows = flatten_days(parse_payload(files))
    assert rows.count() == 24
    assert rows.where(F.col("city") == "new york").select("source_file").first()[0] == \
        "new york_weather_2026-01-12T07-00-00.json"


def test_json_folder_is_listed_outside_the_plan(spark, tmp_path):
    # Made-up replies; a subfolder and names that begin with "_" or hold % or quotes.
    folder = tmp_path / "some replies"
    (folder / "older.json").mkdir(parents=True)
    names = ["_first_weather_x.json", "50%25_weather_x.json", "it's \u00e9_weather_x.json", "new york_weather_x.json"]
    for name in names:
        (folder / name).write_bytes(b'{"timezone":\r\n"' + name.encode() + b'"}')
    files = read_json_folder(spark, str(folder))
    # Spark's own file reader would keep the status of every file on its driver.
    assert files.inputFiles() == []
    got = {r.source_file: r for r in parse_payload(files).collect()}
    assert sorted(got) == sorted(names)
    for name, row in got.items():
        assert row.payload == f'{{"timezone":\r\n"{name}"}}' and row.doc.timezone == name
        assert row.city == name.removesuffix("_weather_x.json")


def test_strict_mode_fails_on_quarantined_input(spark):
    # A made-up truncated reply for the test.
    rows = sample.snapshot_rows()[:2]
    broken = list(rows[0])
    broken[0] = "broken_weather_2026-01-12T07-00-00.json"
    broken[8] = broken[8][:40]
    snaps = spark.createDataFrame(rows + [tuple(broken)], schemas.SNAPSHOTS)
    out = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(ValueError, match="broken_weather"):
        layers.store_silver(stored_files(snaps), f"{out}/silver", f"{out}/quarantine", strict=True)
    layers.store_silver(stored_files(snaps), f"{out}/silver", f"{out}/quarantine")
    q = layers.read_quarantine(spark, out).collect()
    assert [(r.source_file, r.reason) for r in q] == [("broken_weather_2026-01-12T07-00-00.json", "unparsable_payload")]
    assert layers.read_silver(spark, out).count() == 16


def test_window_refresh_touches_only_its_days(spark):
    snaps = spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS)
    out = tempfile.mkdtemp(prefix="window-")
    layers.store_silver(stored_files(snaps), f"{out}/silver", f"{out}/quarantine", by_month=True)
    layers.refresh_gold(spark, out)
    before = {d: os.path.getmtime(os.path.join(out, "gold", d)) for d in os.listdir(f"{out}/gold") if d.startswith("date=")}
    got = layers.refresh_window(spark, out, "2026-01-08", "2026-01-09")
    assert got.count() == 6
    after = {d: os.path.getmtime(os.path.join(out, "gold", d)) for d in os.listdir(f"{out}/gold") if d.startswith("date=")}
    changed = sorted(d for d in before if after[d] != before[d])
    assert changed == ["date=2026-01-08", "date=2026-01-09"]
    gold = layers.read_gold(spark, out)
    silver = spark.createDataFrame(
        flatten_days(parse_payload(stored_files(snaps))).drop("pos", "date_text", "date_status").collect(),
        schemas.SILVER)
    expected = city_day_table(silver)
    assert gold.exceptAll(expected).count() == 0 and expected.exceptAll(gold).count() == 0


def test_distinct_cities_in_first_appearance_order(spark):
    gold = spark.createDataFrame(
        [(dt.date(2025, 1, 2), "b"), (dt.date(2025, 1, 1), "c"), (dt.date(2025, 1, 2), "a"), (None, "d")],
        "date date, city string")
    assert [r.city for r in aggregates.distinct_cities(gold).orderBy("position").collect()] == ["c", "a", "b", "d"]


def test_days_that_leave_silver_leave_gold(spark, tmp_path):
    out = str(tmp_path)
    rows = [(dt.date(2026, 1, d), "a", 1.0, 2.0, "UTC", 3.0, 1.0, 0.0, 5.0, "a_weather_x.json", 2.0) for d in (5, 6, 7)]

    def store(days):
        kept = spark.createDataFrame([r for r in rows if r[0].day in days], schemas.SILVER)
        kept.withColumn("month", F.trunc("date", "month")).write.mode("overwrite").partitionBy("month").parquet(f"{out}/silver")

    def stored_days():
        return [sorted(r.date.day for r in read(spark, out).collect()) for read in (layers.read_gold, layers.read_summary)]

    store({5, 6, 7})
    layers.refresh_gold(spark, out)
    assert stored_days() == [[5, 6, 7]] * 2
    store({5, 7})
    layers.refresh_window(spark, out, "2026-01-06", "2026-01-06")
    assert stored_days() == [[5, 7]] * 2
    store({7})
    layers.refresh_gold(spark, out)
    assert stored_days() == [[7]] * 2


def test_one_large_month_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("2026-01-05").cast("date").alias("month"), F.sha2(F.col("id").cast("string"), 256))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        storage.cluster_by(rows.repartition(8), "month").write.partitionBy("month").parquet(f"{tmp_path}/t")
    finally:
        spark.conf.unset(size)
    assert len(list(tmp_path.glob("t/month=*/*.parquet"))) > 1


def test_channel_comparison(spark):
    schema = "date date, city string, temp_min_celsius double, temp_max_celsius double"
    days = [dt.date(2026, 1, d) for d in (5, 6, 7)]
    first = spark.createDataFrame([(days[0], "a", 1.0, 5.0), (days[1], "a", 4.0, None), (None, "a", 9.0, 9.0)], schema)
    second = spark.createDataFrame([(days[0], "a", 2.0, 5.0), (days[1], "a", 1.0, 3.0), (days[2], "b", 1.0, 3.0)], schema)
    found = {r.city: tuple(r)[1:] for r in aggregates.compare_channels(first, second).collect()}
    assert found["a"] == (2, 2, 2, 1.0, pytest.approx(5**0.5), 0.0, 0.0)
    assert found["b"] == (0, 1, 0, None, None, None, None)


def test_ingest_run_stores_good_replies_only(spark, tmp_path):
    run = dt.datetime(2026, 1, 12, 6)
    replies = spark.createDataFrame(
        [(f"{c}_weather_x.json", i, c, run, status, None, body) for i, (c, status, body) in enumerate(
            [("a", 200, "{}"), ("b", 200, "{"), ("c", 503, None), ("d", None, None)])],
        "source_file string, location_id long, city string, run_ts timestamp_ntz, http_status int, error string, payload string",
    )
    outcome = {r.city: r for r in layers.run_ingest(replies, str(tmp_path)).collect()}
    assert {c: (r.stored, r.http_status, r.error is None) for c, r in outcome.items()} == {
        "a": (1, 200, True), "b": (0, 200, False), "c": (0, 503, False), "d": (0, None, False)}
    assert [r.city for r in layers.read_bronze(spark, str(tmp_path)).collect()] == ["a"]
    assert spark.read.parquet(f"{tmp_path}/fetch_errors").count() == 3


def test_a_faulty_file_aborts_its_run_alone(spark, tmp_path):
    # A made-up truncated reply in the second run.
    rows = sample.snapshot_rows()
    rows[4] = (*rows[4][:8], rows[4][8][:40], rows[4][9])
    snaps = spark.createDataFrame([*rows, rows[0]], schemas.SNAPSHOTS)
    for _ in range(2):  # loading again adds nothing
        first, second = layers.load_clean_runs(snaps, str(tmp_path)).orderBy("run_ts").collect()
        assert tuple(first)[1:] == (3, 0, 1, None, 24, None)
        assert tuple(second)[1:] == (3, 1, 0, rows[4][0], 0, "unparsable")
        stored = layers.read_silver(spark, str(tmp_path))
        assert stored.count() == 24 and stored.where(F.col("source_file").contains("08-30-00")).count() == 0


def test_a_rerun_replaces_all_of_its_run(spark, tmp_path):
    """Made-up replies: the first location fails, then succeeds; the second the other way."""
    run, other = dt.datetime(2026, 1, 12, 7), dt.datetime(2026, 1, 13, 7)

    def reply(name, at, ok):
        return (f"{name}_weather_{at:%Y-%m-%dT%H-%M-%S}.json", 1, name, at, 200 if ok else 503, None if ok else "down", "{}" if ok else None)

    columns = "source_file string, location_id long, city string, run_ts timestamp_ntz, http_status int, error string, payload string"
    for rows in ([reply("a", run, False), reply("a", other, False)], [reply("a", run, True)]):
        layers.store_bronze(spark.createDataFrame(rows, columns), str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/fetch_errors")
    assert [r.run_ts for r in layers.read_bronze(spark, str(tmp_path)).collect()] == [run]
    assert [r.run_ts for r in errors.collect()] == [other]
    layers.store_bronze(spark.createDataFrame([reply("a", run, False)], columns), str(tmp_path))
    assert layers.read_bronze(spark, str(tmp_path)).count() == 0


def test_a_run_refused_on_reload_leaves_silver(spark, tmp_path):
    # A made-up truncated reply arrives for a run that was clean before.
    rows = sample.snapshot_rows()
    broken = list(rows[0])
    broken[0] = broken[0].replace("_weather_", "-north_weather_")
    broken[8] = broken[8][:40]
    for landed in (rows, [*rows, tuple(broken)]):
        layers.load_clean_runs(spark.createDataFrame(landed, schemas.SNAPSHOTS), str(tmp_path))
    left = {r.source_file for r in layers.read_silver(spark, str(tmp_path)).collect()}
    assert left == {r[0] for r in rows if r[2] != rows[0][2]}


def test_bodies_are_parsed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    files = stored_files(spark.createDataFrame(sample.snapshot_rows(), schemas.SNAPSHOTS))
    layers.store_silver(files.withColumn("payload", counted("payload")), f"{tmp_path}/silver", f"{tmp_path}/quarantine")
    assert read.value == 6 and layers.read_silver(spark, str(tmp_path)).count() == 48


def test_runs_of_a_day_share_a_folder(spark, tmp_path):
    rows = sample.snapshot_rows()
    for landed in (rows, rows[:3]):  # loading the first run again leaves the other as it was
        layers.load_clean_runs(spark.createDataFrame(landed, schemas.SNAPSHOTS), str(tmp_path))
        assert layers.read_silver(spark, str(tmp_path)).count() == 48
    assert [p.name for p in tmp_path.glob("silver/*=*")] == ["run_day=2026-01-12"]
