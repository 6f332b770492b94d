"""Fetching with an in-process transport, storing bronze by run, and CSV export."""

import datetime as dt
import json
import os
import tempfile
from stratus.plans import layers
from stratus.sources import schemas, storage
from tests import sample


def fake_transport(request):
    """Made-up service for the test: answers from the sample, fails one city."""
    if request["city"] == "brinmouth":
        raise ConnectionError("connection reset by peer")
    if request["latitude"] is None or request["longitude"] is None:
        return 400, "Bad Request", json.dumps({"error": True, "reason": "missing coordinates"})
    return 200, None, sample.payload(request["city"])


def test_csv_round_trip_keeps_values(spark):
    # Made-up city names for the test, chosen to stress CSV quoting.
    rows = [
        (dt.date(2025, 1, 1), 'a, "quoted" city', 1.0, 2.0, "UTC", 8.100000000000001, 1e-4, None, 0.0,
         "f1.json", 8.100000000000001 - 1e-4),
        (None, "  spaced  ", None, None, None, None, None, None, None, "f2.json", None),
        (dt.date(2025, 1, 2), "Port Karévell", -0.0, 1e300, "", 1.5, -3.25, 2.0, 30.0, "f3.json", 4.75),
        (dt.date(2025, 1, 2), "", 5e-324, 2.0, "Europe/Berlin", 1.0, 2.0, 3.0, 4.0, "f4.json", -1.0),
    ]
    silver = spark.createDataFrame(rows, schemas.SILVER)
    root = tempfile.mkdtemp(prefix="export-")
    from stratus.operators import aggregates
    from stratus.operators.gold import city_day_table

    gold = city_day_table(silver)
    layers.export_csv(silver, gold, aggregates.daily_summary(gold), root)
    layers.export_csv(silver, gold, aggregates.daily_summary(gold), root)
    s_back, g_back, _ = layers.read_exports(spark, root)
    assert sorted(map(tuple, s_back.collect()), key=repr) == sorted(map(tuple, silver.collect()), key=repr)
    assert sorted(map(tuple, g_back.collect()), key=repr) == sorted(map(tuple, gold.collect()), key=repr)
    with open([os.path.join(f"{root}/gold_csv", f) for f in sorted(os.listdir(f"{root}/gold_csv"))
               if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:3] == ["date", "city", "latitude"]


def test_storage_root_prefers_checkpoint_dir(spark):
    root = storage.storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert storage.new_run_dir(spark, "x") != storage.new_run_dir(spark, "x")
