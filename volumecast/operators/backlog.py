"""Forecast of open tickets: those open today and those to come, by how long tickets stay open."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volumecast.functions.columns import day_of
from volumecast.operators.rollup import latest_records


def ticket_lifetimes(tickets: DataFrame) -> DataFrame:
    """(ticket_group, created, resolved, seen, n): tickets by the days on which they were
    created, resolved (NULL while open) and last exported, from each ticket's latest record."""
    order = ("loaded_at", "created_time", "resolved_time", "ticket_group")
    return (latest_records(tickets.select("ticket_id", *order), order=order)
            .groupBy("ticket_group", day_of("created_time").alias("created"), day_of("resolved_time").alias("resolved"),
                     day_of("loaded_at").alias("seen")).agg(F.count("*").alias("n")))


def age_on(day: Column | str) -> Column:
    return F.greatest(F.datediff(day, "created"), F.lit(0))


def open_shares(lifetimes: DataFrame) -> DataFrame:
    """(series, shares): the share of tickets still open after each age in days, from 0 to the
    oldest age seen. Tickets that are still open count until they were last seen
    (the Kaplan-Meier estimate)."""
    by_age = (lifetimes.groupBy("series", age_on(F.coalesce("resolved", "seen")).alias("age"))
              .agg(F.sum("n").alias("ended"), F.sum(F.when(F.col("resolved").isNotNull(), F.col("n")).otherwise(0)).alias("done")))
    ages = Window.partitionBy("series").orderBy("age")
    at_risk = F.sum("ended").over(ages.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shares = (by_age.withColumn("factor", 1 - F.col("done") / at_risk)
              .withColumn("share", F.product("factor").over(ages.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .select("series", F.col("age").alias("until"), "share", F.lag("share", 1, 1.0).over(ages).alias("before"),
                      F.lag("age", 1, -1).over(ages).alias("after"))
              .withColumn("age", F.explode(F.sequence(F.col("after") + 1, "until"))))
    share = F.when(F.col("age") == F.col("until"), F.col("share")).otherwise(F.col("before"))
    return (shares.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("age", share.alias("share")))).alias("s"))
            .select("series", F.col("s.share").alias("shares")))


def forecast_backlog(lifetimes: DataFrame, arrivals: DataFrame, as_of: date, periods: int) -> DataFrame:
    """(series, day, carried_over, arriving, backlog) for each of the `periods` days after `as_of`.

    `lifetimes` is as above with a series instead of the group and holds the tickets created up
    to `as_of`; `arrivals` (series, day, forecast) the tickets expected on each of those days. A
    ticket resolved later than a day is open on it; one without an end is open with the
    probability that its age gives, given that it was open when last seen."""
    shares = open_shares(lifetimes)
    first, last = as_of + timedelta(days=1), as_of + timedelta(days=periods)

    def share(age: Column) -> Column:
        return F.get("shares", F.least(age, F.size("shares") - 1))

    carried = (lifetimes.where(F.col("resolved").isNull() | (F.col("resolved") > F.lit(first))).join(shares, "series")
               .withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
               .withColumn("open", F.when(F.col("resolved").isNotNull(), (F.col("resolved") > F.col("day")).cast("double"))
                           .otherwise(F.least(share(age_on("day")) / share(age_on("seen")), F.lit(1.0))))
               .select("series", "day", (F.col("n") * F.col("open")).alias("carried_over"), F.lit(0.0).alias("arriving")))
    arriving = (arrivals.join(shares, "series").withColumnRenamed("day", "created")
                .withColumn("day", F.explode(F.sequence("created", F.lit(last))))
                .select("series", "day", F.lit(0.0).alias("carried_over"),
                        (F.coalesce("forecast", F.lit(0.0)) * share(age_on("day"))).alias("arriving")))
    return (carried.union(arriving).groupBy("series", "day")
            .agg(F.sum("carried_over").alias("carried_over"), F.sum("arriving").alias("arriving"))
            .withColumn("backlog", F.col("carried_over") + F.col("arriving")))
