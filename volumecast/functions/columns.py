"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from volumecast.functions.calendar import NAMED_QUEUES, OTHER_QUEUE


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp. Time of day, midnight included, only picks the date."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def midnight_of(day: Column | str) -> Column:
    """A date as the model timestamp: that day at 00:00, without a time zone."""
    return (F.col(day) if isinstance(day, str) else day).cast("timestamp_ntz")


def queue_bucket(group: Column | str, keep: Iterable[str] = NAMED_QUEUES,
                 other: str = OTHER_QUEUE) -> Column:
    """Keep the named queues as they are and fold every other group, NULL included,
    into one bucket. Matching is exact: case and spaces count."""
    g = F.col(group) if isinstance(group, str) else group
    keep = list(keep)
    return F.when(g.isin(keep), g).otherwise(F.lit(other))


def holiday_flag(day: Column | str, holidays: Iterable[date]) -> Column:
    """1 on a listed holiday, else 0 (also for a NULL day)."""
    d = F.col(day) if isinstance(day, str) else day
    days = [F.lit(h) for h in holidays]
    if not days:
        return F.lit(0)
    return F.when(d.isin(days), F.lit(1)).otherwise(F.lit(0))


def round_to_long(x: Column | str) -> Column:
    """Round half away from zero to a whole number (Spark's HALF_UP), as bigint."""
    c = F.col(x) if isinstance(x, str) else x
    return F.round(c, 0).cast("long")
