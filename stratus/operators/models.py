"""Per-city models of the daily minimum temperature, fitted from aggregates.

Both models need only sums of products per city, which Spark computes with
partial aggregation; the small per-city systems are then solved in one
vectorized pass. No city's rows are ever gathered into one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.timeseries import next_day_pairs

FEATURES = ("temp_min_celsius", "temp_max_celsius", "precipitation_mm", "wind_speed_max_kmh")
COEFFICIENTS = ("b0", "b_min", "b_max", "b_precip", "b_wind")
MIN_PAIRS = 5

_MODEL_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("n_pairs", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in COEFFICIENTS]
)


def _solve(stats: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solves the normal equations of every city in a batch of per-city sums."""
    k = len(COEFFICIENTS)
    for pdf in stats:
        out = []
        for row in pdf.itertuples(index=False):
            rec = {"city": row.city, "n_pairs": int(row.n)}
            coef = [None] * k
            if row.n >= MIN_PAIRS:
                xtx = np.array([[getattr(row, f"xx_{i}_{j}") for j in range(k)] for i in range(k)], dtype=float)
                xty = np.array([getattr(row, f"xy_{i}") for i in range(k)], dtype=float)
                diag = np.sqrt(np.diag(xtx))
                if np.all(diag > 0):
                    scaled = xtx / np.outer(diag, diag)
                    if np.linalg.matrix_rank(scaled, tol=1e-10) == k:
                        b = np.linalg.solve(scaled, xty / diag) / diag
                        coef = [float(v) for v in b]
            rec.update(dict(zip(COEFFICIENTS, coef)))
            out.append(rec)
        yield pd.DataFrame(out, columns=_MODEL_SCHEMA.fieldNames())


def next_day_min_temp_model(gold: DataFrame) -> DataFrame:
    """Per city, ordinary least squares of the next day's minimum on today's four
    measures. Coefficients and RMSE are NULL below five pairs or when the design
    is rank-deficient; cities without pairs still get a row."""
    pairs = next_day_pairs(gold, FEATURES, "temp_min_celsius")
    complete = F.col("_label").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    x = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    y = F.col("_label")
    k = len(x)
    sums = [F.count(F.when(complete, F.lit(1))).alias("n")]
    sums += [F.sum(F.when(complete, x[i] * y)).alias(f"xy_{i}") for i in range(k)]
    sums += [F.sum(F.when(complete, x[i] * x[j])).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    stats = pairs.groupBy("city").agg(*sums)
    stats = stats.select(
        "*", *[F.col(f"xx_{j}_{i}").alias(f"xx_{i}_{j}") for i in range(k) for j in range(i)]
    ).fillna(0.0)
    fitted = stats.mapInPandas(_solve, _MODEL_SCHEMA)
    # Residuals need a second pass: as a difference of sums the error loses its digits.
    predicted = sum((F.col(b) * v for b, v in zip(COEFFICIENTS[1:], x[1:])), F.col("b0"))
    errors = pairs.where(complete).join(fitted, "city").groupBy("city").agg(
        F.sqrt(F.avg(F.pow(y - predicted, 2))).alias("rmse")
    )
    return fitted.join(errors, "city", "left")


TEMPERATURES = ("temp_max_celsius", "temp_min_celsius")


def ar1_forecast(gold: DataFrame, horizon: int = 7, half_life: float = 30.0) -> DataFrame:
    """Forecasts each city's daily maximum and minimum ``horizon`` days past its last
    complete day with a first-order autoregression per measure.

    For each measure, y[d+1] = a + phi * y[d] is fitted by weighted least squares over
    all pairs of consecutive days; a pair counts half as much for every ``half_life``
    days that it lies before the city's last day, so the level the forecast returns to
    follows the season. The h-step forecast from the last value y_T is
    a * (1 + phi + ... + phi^(h-1)) + phi^h * y_T. With fewer than three pairs, or no
    variance in y[d], it is NULL. A city without any complete day has no rows.
    """
    return _forecast(gold, horizon, half_life).drop("_base_max", "_base_min")


def _forecast(gold: DataFrame, horizon: int, half_life: float) -> DataFrame:
    city = Window.partitionBy("city")
    days = city.orderBy("date")
    follows = F.lead("date").over(days) == F.date_add("date", 1)
    age = F.datediff(F.max("date").over(city), "date")
    dated = gold.where(F.col("date").isNotNull()).select(
        "city", "date", *TEMPERATURES, F.pow(F.lit(0.5), age / half_life).alias("_w"),
        *(F.when(follows, F.lead(m).over(days)).alias(f"_next_{m}") for m in TEMPERATURES),
    )
    complete = F.col(TEMPERATURES[0]).isNotNull() & F.col(TEMPERATURES[1]).isNotNull()
    sums = [F.max(F.when(complete, F.struct(F.col("date").alias("d"), *TEMPERATURES))).alias("_last")]
    for m in TEMPERATURES:
        x, y = F.col(m), F.col(f"_next_{m}")
        pair = x.isNotNull() & y.isNotNull()
        w = F.when(pair, F.col("_w"))
        sums += [F.count_if(pair).alias(f"n_{m}"), F.var_pop(F.when(pair, x)).alias(f"v_{m}"), F.sum(w).alias(f"w_{m}"),
                 F.sum(w * x).alias(f"x_{m}"), F.sum(w * y).alias(f"y_{m}"),
                 F.sum(w * x * x).alias(f"xx_{m}"), F.sum(w * x * y).alias(f"xy_{m}")]
    h = F.col("horizon")
    forecasts = []
    for m in TEMPERATURES:
        n, v, w, x, y, xx, xy = (F.col(f"{part}_{m}") for part in ("n", "v", "w", "x", "y", "xx", "xy"))
        spread = w * xx - x * x
        phi = F.when((n >= 3) & (v > 0) & (spread > 0), F.try_divide(w * xy - x * y, spread))
        a = F.try_divide(y - phi * x, w)
        steps = F.when(F.abs(phi - 1.0) < 1e-12, h.cast("double")).otherwise(F.try_divide(1.0 - F.pow(phi, h), 1.0 - phi))
        name = m.removesuffix("_celsius")
        forecasts += [(a * steps + F.pow(phi, h) * F.col(f"_last.{m}")).alias(f"{name}_forecast"),
                      n.cast("long").alias(f"n_pairs_{name}")]
    return (
        dated.groupBy("city").agg(*sums).where(F.col("_last").isNotNull())
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "city", F.date_add(F.col("_last.d"), h).alias("forecast_date"), h.cast("int").alias("horizon"),
            F.col("_last.d").alias("base_date"), *forecasts,
            F.col("_last.temp_max_celsius").alias("_base_max"), F.col("_last.temp_min_celsius").alias("_base_min"),
        )
    )


def forecast_backtest(gold: DataFrame, horizon: int = 7, half_life: float = 30.0) -> DataFrame:
    """Held-out accuracy of :func:`ar1_forecast`, per city.

    Each city's last ``horizon`` calendar days are held out: the model is fitted on the
    days before and scored on the held-out days that have an observation and that its
    forecast reaches, beside a persistence forecast (the last complete day carried
    forward). Cities without such a day have no row.
    """
    last = F.max("date").over(Window.partitionBy("city"))
    dated = gold.where(F.col("date").isNotNull()).withColumn("_cutoff", F.date_sub(last, horizon))
    forecast = _forecast(dated.where(F.col("date") <= F.col("_cutoff")), horizon, half_life)
    observed = dated.where(
        (F.col("date") > F.col("_cutoff")) & F.coalesce(*TEMPERATURES).isNotNull()
    ).select("city", F.col("date").alias("forecast_date"), *TEMPERATURES)

    def error(predicted: str, seen: str) -> Column:
        return F.avg(F.abs(F.col(predicted) - F.col(seen)))

    return forecast.join(observed, ["city", "forecast_date"]).groupBy("city").agg(
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        error("temp_min_forecast", "temp_min_celsius").alias("mae_min_model"),
        error("_base_min", "temp_min_celsius").alias("mae_min_persistence"),
        error("temp_max_forecast", "temp_max_celsius").alias("mae_max_model"),
        error("_base_max", "temp_max_celsius").alias("mae_max_persistence"),
    )
