"""Missing minimum temperatures, estimated from the nearest places that reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.places import city_positions, nearest_among, nearest_cities, union_all
from stratus.sources.storage import saved

#: Near cities looked through at first. Days on which too few of them reported have a search of their own.
LOOK_AT = 32


def city_means(known: DataFrame) -> DataFrame:
    return known.groupBy("city").agg(F.avg("temp_min_celsius").alias("mean"))


def gap_days(gold: DataFrame) -> DataFrame:
    """``(city, date)`` for each day from a city's first to its last that has no row or no
    minimum temperature."""
    dated = gold.where("date is not null")
    held = dated.groupBy("city").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.collect_set(F.when(F.col("temp_min_celsius").isNotNull(), F.col("date"))).alias("known"),
    )
    days = F.array_except(F.sequence("first", "last"), "known")
    return held.select("city", F.explode(days).alias("date"))


def estimate(days: DataFrame, known: DataFrame, positions: DataFrame, neighbours: int = 5) -> DataFrame:
    """Minimum temperatures for ``days`` (``city``, ``date``) from the ``known`` ones (also with
    ``temp_min_celsius``): ``(city, date, temp_min_celsius, n_neighbours, nearest_km)``.

    The nearest cities with a minimum on that day say how far it departs from their own
    means; closer ones weigh more, and the average departure is added to the city's own mean.
    Days without any neighbour have 0 and NULLs. Cities without a position or a mean take no
    part.
    """
    means = saved(city_means(known).join(positions.select("city"), "city", "left_semi"), "city-means")
    places = saved(positions.join(means.select("city"), "city", "left_semi"), "places-with-means")
    departures = known.join(means, "city").select(
        F.col("city").alias("neighbour"), "date", (F.col("temp_min_celsius") - F.col("mean")).alias("departure")
    )
    days = saved(days.join(means, "city"), "gap-days")

    def drawn(days: DataFrame, near: DataFrame, *on: str) -> DataFrame:
        reported = days.join(near, ["city", *on]).join(departures, ["neighbour", "date"])
        order = Window.partitionBy("city", "date").orderBy("km", "neighbour")
        used = reported.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= neighbours)
        weight = 1 / (1 + F.col("km"))
        shifts = used.groupBy("city", "date").agg(
            (F.sum(weight * F.col("departure")) / F.sum(weight)).alias("shift"),
            F.count("*").cast("int").alias("n_neighbours"), F.min("km").alias("nearest_km"),
        )
        return saved(days.join(shifts, ["city", "date"], "left").fillna({"n_neighbours": 0}), "gap-estimates")

    first = drawn(days, nearest_cities(days.select("city").distinct(), places, LOOK_AT))
    enough = F.col("n_neighbours") >= neighbours
    # On the other days each city looks through the places that reported on that very day.
    open_ = first.where(~enough).select(*days.columns)
    reporting = departures.join(open_.select("date").distinct(), "date", "left_semi").select(F.col("neighbour").alias("city"), "date")
    near = nearest_among(*(t.select("city", "date").join(places, "city") for t in (open_, reporting)), neighbours, "date")
    found = [first.where(enough), drawn(open_, near, "date")]
    return union_all(found).select(
        "city", "date", (F.col("mean") + F.col("shift")).alias("temp_min_celsius"), "n_neighbours", "nearest_km"
    )


def filled_gaps(gold: DataFrame) -> DataFrame:
    """An estimate for every gap of the city-day table."""
    known = gold.where("date is not null and temp_min_celsius is not null")
    return estimate(gap_days(gold), known, city_positions(gold))


def with_gaps_filled(gold: DataFrame, estimates: DataFrame) -> DataFrame:
    """The city-day table with the estimates in place and marked by ``is_estimate``.

    A day without a row gets one that holds its city, date and estimate. Threshold
    indicators keep telling what was observed."""
    filled = estimates.where("temp_min_celsius is not null").select(
        "city", "date", F.col("temp_min_celsius").alias("estimate")
    )
    rows = gold.join(filled, ["city", "date"], "full").withColumn("is_estimate", F.col("estimate").isNotNull().cast("int"))
    return rows.withColumn("temp_min_celsius", F.coalesce("temp_min_celsius", "estimate")).select(*gold.columns, "is_estimate")


def held_out_error(gold: DataFrame, one_in: int = 10) -> DataFrame:
    """How well known days are estimated when one in so many is hidden, picked by a hash:
    ``(n_days, neighbour_error, mean_error)``, the root mean squared errors of the estimates
    and of each city's plain mean over the days left."""
    known = gold.where("date is not null and temp_min_celsius is not null").select("city", "date", "temp_min_celsius")
    hidden = F.pmod(F.xxhash64("city", "date"), F.lit(one_in)) == 0
    tested, kept = known.where(hidden), known.where(~hidden)
    guesses = estimate(tested.select("city", "date"), kept, city_positions(gold)).where("temp_min_celsius is not null")
    compared = tested.join(guesses.withColumnRenamed("temp_min_celsius", "guess"), ["city", "date"]).join(city_means(kept), "city")

    def error(guess: str):
        return F.sqrt(F.avg((F.col("temp_min_celsius") - F.col(guess)) ** 2))

    return compared.agg(F.count("*").alias("n_days"), error("guess").alias("neighbour_error"), error("mean").alias("mean_error"))
