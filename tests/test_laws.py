"""Laws the layers obey on the given tables, odd rows included."""

import pytest
from pyspark.sql import functions as F

from stratus.config import FLAG_COLUMNS
from stratus.plans import bronze, feed


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_gold_laws(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    for gold in (feed.city_day_table_from_feed(spark, tables_dir), bronze.combined_gold(spark, tables_dir)):
        row = gold.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.coalesce(F.col("date").cast("string"), F.lit("<null>")), "city").alias("keys"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in (*FLAG_COLUMNS, "is_weekend")],
            F.count_if(F.col("is_heavy_rain") > F.col("is_wet_day")).alias("heavy_not_wet"),
            F.count_if(F.col("is_wet_day") > F.col("is_rainy_day")).alias("wet_not_rainy"),
            F.count_if(F.col("is_freezing") > F.col("is_cold_day")).alias("freezing_not_cold"),
        ).first().asDict()
        assert row["n"] == row["keys"] > 0
        assert all(v == 0 for k, v in row.items() if k not in ("n", "keys"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_flattened_rows_equal_time_lengths(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    files = bronze.parsed_files(spark, tables_dir)
    positions = files.select(F.sum(F.coalesce(F.size(F.col("doc")["daily"]["time"]), F.lit(0)))).first()[0]
    q = bronze.quality_report(spark, tables_dir).where("metric = 'rejected_rows'").first().value
    assert bronze.snapshot_silver(spark, tables_dir).count() + q == positions
