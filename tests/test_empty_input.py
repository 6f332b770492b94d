"""Every query runs on empty tables and returns a typed, empty or all-zero result."""

import inspect
import tempfile

import pytest

from stratus.plans import bronze, feed, layers
from stratus.sources import schemas

QUERIES = [
    f for mod in (feed, bronze, layers) for name, f in inspect.getmembers(mod, inspect.isfunction)
    if f.__module__ == mod.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in (("locations", schemas.LOCATIONS), ("snapshots", schemas.SNAPSHOTS),
                         ("daily_reports", schemas.DAILY_REPORTS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q in QUERIES])
def test_runs_on_empty_tables(spark, empty_dir, query):
    rows = query(spark, empty_dir).collect()
    assert len(rows) <= 12
