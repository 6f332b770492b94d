"""Jobs over the flat delivery channel (``daily_reports``).

The feed's rows already have the history layout, all as text. ``silver_scan``
types them; ``latest_city_day`` keeps the newest version of every place-day;
``silver_to_gold`` adds the indicators. Every analysis below starts from that
city-day table, built lazily so Catalyst plans each query end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import aggregates, approx, hypothesis, models, ranks, resampling, timeseries
from stratus.operators.dedup import latest_per_key
from stratus.operators.gold import city_day_table, enrich
from stratus.sources import storage, tables
from stratus.sources.reports import accepted, rejected, silver_from_reports, typed_reports


def feed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_reports(tables.daily_reports(spark, tables_dir))


def feed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_day_table(feed_silver(spark, tables_dir))


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history rows of the feed. Rows with malformed dates go to a quarantine that keeps
    their text."""
    typed = typed_reports(tables.daily_reports(spark, tables_dir))
    rejected(typed).write.parquet(f"{storage.new_run_dir(spark, 'silver-scan')}/quarantine")
    return accepted(typed)


def malformed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine view: feed rows whose date text is present but not a real ISO date,
    one row per distinct (text, city, file) with the number of input rows."""
    q = rejected(typed_reports(tables.daily_reports(spark, tables_dir)))
    return q.groupBy("date_text", "city", "source_file").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def latest_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole row of the newest delivered file for every (date, city)."""
    return latest_per_key(feed_silver(spark, tables_dir))


def city_day_table_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis-ready city-day table with indicators and calendar columns."""
    return enrich(latest_per_key(feed_silver(spark, tables_dir)))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.daily_summary(feed_gold(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = feed_silver(spark, tables_dir)
    return aggregates.run_report(silver, city_day_table(silver))


def flag_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.flag_prevalence(feed_gold(spark, tables_dir))


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.city_summary(feed_gold(spark, tables_dir))


def summary_with_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = feed_gold(spark, tables_dir)
    return aggregates.summary_with_flags(gold, aggregates.city_summary(gold))


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.monthly_city_climate(feed_gold(spark, tables_dir))


def city_temperature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.temperature_records(feed_gold(spark, tables_dir))


def wettest_days_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.wettest_days(feed_gold(spark, tables_dir), top=3)


def freshness_by_city(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    return timeseries.freshness(feed_gold(spark, tables_dir), as_of)


def missing_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.missing_days(feed_gold(spark, tables_dir))


def rolling_7day_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_7day(feed_gold(spark, tables_dir))


def cold_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.cold_spells(feed_gold(spark, tables_dir))


def heat_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.heat_spells(feed_gold(spark, tables_dir))


def lag1_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.lag1_autocorrelation(feed_gold(spark, tables_dir))


def anova_min_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do daily minimum temperatures differ between cities? One-way ANOVA."""
    return hypothesis.one_way_anova(feed_gold(spark, tables_dir), "temp_min_celsius", "city")


def chi_square_rain_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.chi_square_independence(feed_gold(spark, tables_dir), "is_rainy_day", "is_cold_day")


def chi_square_rain_cold_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.chi_square_independence_by(
        feed_gold(spark, tables_dir), "is_rainy_day", "is_cold_day", "city"
    )


def cold_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.rate_by_group_test(feed_gold(spark, tables_dir), "is_cold_day", "city")


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_gold(spark, tables_dir).where(F.col("date").isNotNull())


def ttest_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.welch_t_test(_dated(spark, tables_dir), "temp_min_celsius", "is_weekend")


def ttest_weekend_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.pooled_t_test(_dated(spark, tables_dir), "temp_min_celsius", "is_weekend")


def ttest_weekend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypothesis.welch_t_test_by(_dated(spark, tables_dir), "temp_min_celsius", "is_weekend", "city")


def next_day_min_temp_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, a linear forecast of tomorrow's minimum from today's measures."""
    return models.next_day_min_temp_model(feed_gold(spark, tables_dir))


def temperature_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Per city, daily maximum and minimum forecasts for the days after the history."""
    return models.ar1_forecast(feed_gold(spark, tables_dir), horizon)


def approx_min_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each city's daily minimum temperature."""
    return approx.quartiles_by(feed_gold(spark, tables_dir), "temp_min_celsius", "city")


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Held-out accuracy of the forecast per city, beside a persistence baseline."""
    return models.forecast_backtest(feed_gold(spark, tables_dir), horizon)


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities of the city-day table, numbered in order of first appearance."""
    return aggregates.distinct_cities(feed_gold(spark, tables_dir))


def rank_test_min_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do minimum temperatures differ between cities, whatever their distribution?"""
    return ranks.kruskal_wallis(feed_gold(spark, tables_dir), "temp_min_celsius", "city")


def weekend_effect_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's weekend effect on the minimum temperature with a 95 % interval."""
    return resampling.weekend_effects(feed_gold(spark, tables_dir))
