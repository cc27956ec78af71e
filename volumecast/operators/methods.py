"""Choosing a forecasting method per series by how it did in a backtest.

The linear model competes with two seasonal baselines, which repeat the series' latest
weeks: a hard match for a model on steady queues, and better on those that just changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumecast.functions.columns import midnight_of
from volumecast.operators import forecast as fc

#: In the order in which ties are settled.
METHODS = ("linear", "last_week", "eight_weeks")
SEASON_WEEKS = 8


def seasonal_levels(dense: DataFrame, keys: Sequence[str], origins: Sequence[date]) -> DataFrame:
    """``keys, origin, w, last_week, eight_weeks``: for each weekday, y of the latest such day
    before the origin and the mean of the latest eight, or of those since the series'
    first day. ``dense`` has a row for every day of a series (see ``training_days``)."""
    days = F.lit(7 * SEASON_WEEKS)
    recent = F.filter(F.array(*[F.lit(o) for o in origins]),
                      lambda o: (F.col("day") < o) & (F.col("day") >= F.date_sub(o, days)))
    return (dense.select(*keys, "day", "y", F.explode(recent).alias("origin"))
                 .groupBy(*keys, "origin", F.weekday("day").alias("w"))
                 .agg(F.max_by("y", "day").cast("double").alias("last_week"), F.avg("y").alias("eight_weeks")))


def best_methods(folds: DataFrame, keys: Sequence[str], n_days: int) -> DataFrame:
    """``keys, method, rmse``: the method with the least root mean squared error, compared after
    rounding to six decimals. ``folds`` has y and one forecast column per method; a method
    without a forecast on each of the ``n_days`` days is out. If all are, ``linear`` wins with
    a NULL error."""
    error = folds.groupBy(*keys).agg(*[
        F.when(F.count(m) == n_days, F.sqrt(F.avg((F.col(m) - F.col("y")) * (F.col(m) - F.col("y"))))).alias(m)
        for m in METHODS])
    ranked = F.array(*[F.when(F.col(m).isNotNull(), F.struct(
        F.round(m, 6).alias("rounded"), F.lit(i).alias("place"), F.lit(m).alias("method"), F.col(m).alias("rmse")))
        for i, m in enumerate(METHODS)])
    best = error.select(*keys, F.array_min(ranked).alias("best"))
    return best.select(*keys, F.coalesce("best.method", F.lit(METHODS[0])).alias("method"), F.col("best.rmse").alias("rmse"))


def forecast_by_best_method(daily: DataFrame, keys: Sequence[str], train_end: date, folds: int = 3,
                            horizon: int = 30) -> DataFrame:
    """``keys, ts, method, rmse, forecast`` for the ``horizon`` days after ``train_end``.

    The last ``folds * horizon`` days are the backtest: back-to-back folds, each predicted from
    the days before it. A series younger than that has days without a forecast there, so it
    keeps the linear model."""
    keys = list(keys)
    n_days = folds * horizon
    after = train_end + timedelta(days=1)
    origins = [after - timedelta(days=horizon * k) for k in range(folds, -1, -1)]
    dense = fc.training_days(daily, keys, train_end)
    seasonal = seasonal_levels(dense, keys, origins)

    tested = (fc.backtest(dense, keys, train_end, False, folds, horizon)
                .select(*keys, "origin", F.weekday("day").alias("w"), "y", F.col("forecast").alias("linear"))
                .join(seasonal, [*keys, "origin", "w"], "left"))
    best = best_methods(tested, keys, n_days)

    ahead = fc.forecast_horizon(fc.fit(dense, keys, train_end, False), keys, horizon)
    ahead = ahead.select(*keys, "ts", F.weekday(F.to_date("ts")).alias("w"), F.col("forecast").alias("linear"))
    latest = seasonal.where(F.col("origin") == F.lit(after)).drop("origin")
    chosen = F.coalesce(*[F.when(F.col("method") == m, F.col(m)) for m in METHODS])
    return (ahead.join(latest, [*keys, "w"], "left").join(best, keys)
                 .select(*keys, "ts", "method", "rmse", chosen.alias("forecast")))
