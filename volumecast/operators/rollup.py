"""Daily rollups of ticket rows.

Counting is a partial aggregate: each task counts its rows per (series, day)
before the shuffle, so a queue holding a large share of all tickets costs one
small partial row per task and day, not a hot shuffle partition. The output is
bounded by series x days, not by the number of tickets.

Counting rules: a row counts when its ticket_id is not NULL; repeated rows each
count; the day is the date of created_time, and a NULL time is a day of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volumecast.functions.calendar import NAMED_QUEUES, OTHER_QUEUE
from volumecast.functions.columns import day_of, queue_bucket


def daily_counts(tickets: DataFrame, *, id_col: str = "ticket_id",
                 time_col: str = "created_time") -> DataFrame:
    """(day, y): tickets per creation day."""
    return (tickets.select(day_of(time_col).alias("day"), F.col(id_col).alias("_id"))
                   .groupBy("day").agg(F.count("_id").alias("y")))


def daily_counts_by(tickets: DataFrame, series: F.Column, *, id_col: str = "ticket_id",
                    time_col: str = "created_time") -> DataFrame:
    """(series, day, y) for any series expression."""
    return (tickets.select(series.alias("series"), day_of(time_col).alias("day"),
                           F.col(id_col).alias("_id"))
                   .groupBy("series", "day").agg(F.count("_id").alias("y")))


def daily_counts_by_series(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                           other: str = OTHER_QUEUE, group_col: str = "ticket_group",
                           **kw) -> DataFrame:
    """(series, day, y) per queue bucket: the kept queues and one bucket for the rest."""
    return daily_counts_by(tickets, queue_bucket(group_col, keep, other), **kw)


def daily_counts_by_group(tickets: DataFrame, group_col: str = "ticket_group", **kw) -> DataFrame:
    """(ticket_group, day, y) for every raw group, compared as exact text."""
    return (daily_counts_by(tickets, F.col(group_col), **kw)
            .withColumnRenamed("series", group_col))


def series_volume(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                  other: str = OTHER_QUEUE, group_col: str = "ticket_group",
                  id_col: str = "ticket_id") -> DataFrame:
    """(series, cnt): tickets per bucket, ordered by the bucket's row count
    (rows without an id included), busiest first."""
    return (tickets.select(queue_bucket(group_col, keep, other).alias("series"),
                           F.col(id_col).alias("_id"))
                   .groupBy("series")
                   .agg(F.count("_id").alias("cnt"), F.count(F.lit(1)).alias("_rows"))
                   .orderBy(F.desc("_rows"), "series")
                   .drop("_rows"))


def pivot_series(daily: DataFrame, values: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row per day, one count column per listed series, 0 where a series has no row."""
    names = list(names or values)
    wide = daily.groupBy("day").pivot("series", list(values)).agg(F.sum("y"))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(n) for v, n in zip(values, names)]
    return wide.select("day", *cols)


def dense_daily_series(daily: DataFrame, series: Sequence[str], start: date, end: date) -> DataFrame:
    """Gap-free (series, day, y) for the listed series over [start, end], 0 on days
    without a row. The grid is generated from the parameters; the counts are one
    aggregate over grid and rollup rows together, so no join is needed."""
    spark = daily.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in series])).alias("series"))
            .select("series", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
            .withColumn("y", F.lit(0).cast("long")))
    hits = (daily.where(F.col("day").between(F.lit(start), F.lit(end))
                        & F.col("series").isin(list(series)))
                 .select("series", "day", "y"))
    return grid.unionByName(hits).groupBy("series", "day").agg(F.sum("y").alias("y"))


def approx_distinct_by_series_day(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                                  other: str = OTHER_QUEUE, rsd: float = 0.02,
                                  group_col: str = "ticket_group", id_col: str = "ticket_id",
                                  time_col: str = "created_time") -> DataFrame:
    """(series, day, distinct_tickets): HyperLogLog++ estimate of distinct ticket ids.

    The sketch is a fixed-size partial aggregate, so repeated exports of the same
    ticket are merged without shuffling the ids themselves."""
    return (tickets.where(F.col(id_col).isNotNull())
                   .select(queue_bucket(group_col, keep, other).alias("series"),
                           day_of(time_col).alias("day"), F.col(id_col).alias("_id"))
                   .groupBy("series", "day")
                   .agg(F.approx_count_distinct("_id", rsd).cast("long").alias("distinct_tickets")))


_EARLIEST = datetime(1, 1, 1)

# Which export record of a ticket is its current one: the latest load, then the
# latest update, then a closed record over an open one and the latest close,
# then the latest creation time and the greatest group name. NULLs rank lowest.
LATEST_RECORD_ORDER = ("loaded_at", "last_update_time", "closed_time", "created_time", "ticket_group")


def latest_records(tickets: DataFrame, id_col: str = "ticket_id",
                   order: Sequence[str] = LATEST_RECORD_ORDER) -> DataFrame:
    """One row per ticket id: its current export record.

    A ticket exported again later carries its updated status and times. The
    record is chosen by ``order`` (each column descending, NULL lowest); rows
    equal in all of them are interchangeable. Partial aggregation merges the
    re-exports of a ticket before the shuffle."""
    types = dict(tickets.dtypes)
    key = F.struct(*[
        F.coalesce(F.col(c), F.lit("") if types[c] == "string" else F.lit(_EARLIEST).cast(types[c])).alias(c)
        for c in order])
    cols = [c for c in tickets.columns if c != id_col]
    latest = (tickets.where(F.col(id_col).isNotNull())
                     .groupBy(id_col)
                     .agg(F.max_by(F.struct(*cols), key).alias("_r")))
    return latest.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in cols])


def backlog_events(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                   other: str = OTHER_QUEUE) -> DataFrame:
    """(series, day, opened, closed): tickets created and closed per queue bucket
    and day, from each ticket's latest record, in one pass over the tickets.

    A close recorded before the creation day counts as a close on that day, so
    such a ticket is never open."""
    rec = latest_records(tickets.select("ticket_id", *LATEST_RECORD_ORDER))
    opened = day_of("created_time")
    closed = F.when(F.col("closed_time").isNotNull(), F.greatest(day_of("closed_time"), opened))
    ev = (rec.where(F.col("created_time").isNotNull())
             .select(queue_bucket("ticket_group", keep, other).alias("series"),
                     F.explode(F.array(
                         F.struct(opened.alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                         F.struct(closed.alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c")))).alias("e"))
             .where(F.col("e.day").isNotNull()))
    return (ev.groupBy("series", F.col("e.day").alias("day"))
              .agg(F.sum("e.o").cast("long").alias("opened"), F.sum("e.c").cast("long").alias("closed")))


def backlog_from_events(events: DataFrame, start: date, end: date) -> DataFrame:
    """Open tickets per series at the end of each day of [start, end]: the running
    sum of opened minus closed, with the days before ``start`` folded into one
    opening balance. Columns: series, day, opened, closed, backlog."""
    before = (events.where(F.col("day") < F.lit(start)).groupBy("series")
                    .agg((F.sum("opened") - F.sum("closed")).alias("_carry")))
    inside = events.where(F.col("day").between(F.lit(start), F.lit(end)))
    grid = (events.select("series").distinct()
                  .select("series", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    daily = (grid.join(inside, ["series", "day"], "left").join(before, "series", "left")
                 .select("series", "day",
                         F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                         F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
                         F.coalesce("_carry", F.lit(0)).cast("long").alias("_carry")))
    w = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("series", "day", "opened", "closed",
                        (F.col("_carry") + F.sum(F.col("opened") - F.col("closed")).over(w))
                        .cast("long").alias("backlog"))


def open_backlog(tickets: DataFrame, start: date, end: date, keep: Iterable[str] = NAMED_QUEUES,
                 other: str = OTHER_QUEUE) -> DataFrame:
    """Open tickets per queue bucket at the end of each day of [start, end].

    Uses each ticket's latest record. A ticket is open at the end of day d when
    it was created on or before d and not closed by the end of d (a close
    recorded before creation means the ticket was never open). Each ticket
    adds +1 on its creation day and -1 on its closing day; the backlog is the
    running sum of those events per queue, so the work is linear in tickets
    and no ticket is expanded over the days it stays open. Store the result of
    ``backlog_events`` first when the tickets are large, so they are scanned once.

    Columns: series, day, opened, closed, backlog."""
    return backlog_from_events(backlog_events(tickets, keep, other), start, end)
