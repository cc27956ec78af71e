"""Lasting changes in a series' volume, to tell the period of normal operation from the
busier or quieter times around it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Splits whose squared errors differ by less are equally good.
TOLERANCE = 1e-6


def whole_weeks(first: date, last: date) -> tuple[date, int]:
    """The first Monday on or after ``first``, and how many weeks from there end by ``last``."""
    monday = first + timedelta(days=-first.weekday() % 7)
    return monday, max(0, ((last - monday).days + 1) // 7)


def weekly_totals(daily: DataFrame, monday: date, weeks: int) -> DataFrame:
    """``series, week, total`` for every series and each week from ``monday`` on, numbered from
    0; weeks without tickets are 0."""
    inside = F.col("day").between(F.lit(monday), F.lit(monday + timedelta(days=7 * weeks - 1)))
    counts = (daily.where(inside).groupBy("series", F.floor(F.datediff("day", F.lit(monday)) / 7).alias("week"))
                   .agg(F.sum("y").alias("total")))
    grid = daily.select("series").distinct().select("series", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(weeks - 1).cast("long"))).alias("week"))
    return grid.join(counts, ["series", "week"], "left").select("series", "week", F.coalesce("total", F.lit(0)).cast("double").alias("total"))


def three_phases(totals: DataFrame, weeks: int, min_weeks: int = 13) -> DataFrame:
    """``series, phase, first_week, weeks, weekly_mean``: the split of each series into three
    successive phases of at least ``min_weeks`` that leaves the least squared error around
    the phases' means. Among equally good splits the earliest start of phase 2 wins, then
    that of phase 3.

    With sums up to each week, the error of any split takes three subtractions, so all splits
    are tried: about ``weeks`` squared over two per series, a number set by the calendar. Sums
    are taken around the series' mean, where squares are small and exact enough to compare."""
    series = Window.partitionBy("series")
    centred = totals.withColumn("centre", F.round(F.avg("total").over(series)))
    sums = centred.select("series", (F.col("week") + 1).alias("n"), "centre",
                          F.sum(F.col("total") - F.col("centre")).over(series.orderBy("week")).alias("s"))
    whole = sums.where(F.col("n") == weeks).select("series", "centre", F.col("s").alias("s3"))
    second = sums.select("series", F.col("n").alias("n1"), F.col("s").alias("s1")).where(F.col("n1") >= min_weeks)
    third = sums.select("series", F.col("n").alias("n2"), F.col("s").alias("s2")).where(F.col("n2") <= weeks - min_weeks)

    def explained(total: Column, n: Column) -> Column:
        return total * total / n

    # The squared error is the same for all splits but for this part, which lowers it.
    parts = [(F.col("s1"), F.col("n1")), (F.col("s2") - F.col("s1"), F.col("n2") - F.col("n1")), (F.col("s3") - F.col("s2"), weeks - F.col("n2"))]
    splits = (second.join(third, "series").where(F.col("n2") - F.col("n1") >= min_weeks).join(whole, "series")
                    .withColumn("gain", sum(explained(*part) for part in parts)))
    best = (splits.withColumn("most", F.max("gain").over(series)).where(F.col("gain") >= F.col("most") - TOLERANCE)
                  .groupBy("series").agg(F.min_by(F.struct("n1", "n2", "s1", "s2", "s3", "centre"), F.struct("n1", "n2")).alias("b"))
                  .select("series", "b.*"))
    phases = F.array(*[
        F.struct(F.lit(i + 1).alias("phase"), first.cast("long").alias("first_week"), n.cast("long").alias("weeks"),
                 (F.col("centre") + total / n).alias("weekly_mean"))
        for i, (first, (total, n)) in enumerate(zip([F.lit(0), F.col("n1"), F.col("n2")], parts))])
    return best.select("series", F.explode(phases).alias("p")).select("series", "p.*")
