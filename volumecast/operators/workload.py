"""Hourly workload: daily forecasts spread over the hours of the day, with handling time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DURATION = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"


def duration_hours(text: str) -> Column:
    """An "HH:MM:SS" text in hours, which may exceed 24; NULL for anything else."""
    hours, minutes, seconds = (F.regexp_extract(text, DURATION, i).try_cast("double") for i in (1, 2, 3))
    return hours + minutes / 60 + seconds / 3600


def hour_profiles(tickets: DataFrame) -> DataFrame:
    """(series, by_hour, mean_hours) from rows (series, created_time, time_tracked): a map from
    the hour of the week (0 is Monday's first) to its rows, and the mean handling time.

    Counted per hour of the week before series are put together, so a series with a large
    share of all tickets costs no more than 168 rows a task."""
    hour = F.weekday("created_time") * 24 + F.hour("created_time")
    spent = duration_hours("time_tracked")
    return (tickets.groupBy("series", hour.alias("hour"))
            .agg(F.count("*").alias("n"), F.sum(spent).alias("spent"), F.count(spent).alias("tracked"))
            .groupBy("series")
            .agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"),
                 F.try_divide(F.sum("spent"), F.sum("tracked")).alias("mean_hours")))


def spread_over_hours(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """(series, ts, tickets, work_hours) for every hour of the forecast days (series, ts,
    forecast). A weekday without rows is spread evenly."""
    slot = F.weekday("ts") * 24
    rows = F.transform(F.sequence(F.lit(0), F.lit(23)),
                       lambda h: F.coalesce(F.try_element_at("by_hour", slot + h), F.lit(0).cast("long")))
    days = (daily.join(profiles, "series", "left").withColumn("rows", rows)
            .withColumn("day_rows", F.aggregate("rows", F.lit(0).cast("long"), lambda a, b: a + b)))
    share = F.when(F.col("day_rows") > 0, F.col("n") / F.col("day_rows")).otherwise(F.lit(1 / 24))
    return (days.select("series", "ts", "forecast", "mean_hours", "day_rows", F.posexplode("rows").alias("hour", "n"))
            .select("series", (F.col("ts") + F.make_dt_interval(hours="hour")).alias("ts"),
                    (F.col("forecast") * share).alias("tickets"), "mean_hours")
            .select("series", "ts", "tickets", (F.col("tickets") * F.col("mean_hours")).alias("work_hours")))
