"""Slowly changing history of tickets, from exports that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fields whose changes make a new version, in the order that settles ties.
TRACKED_FIELDS = ("status", "priority", "ticket_group", "agent")


def ticket_versions(records: DataFrame, tracked: Sequence[str] = TRACKED_FIELDS) -> DataFrame:
    """``ticket_id, <tracked>, valid_from, valid_to, is_current``: one row per version.

    Of a ticket's records loaded at the same time, the last updated one counts, then the
    one with the greatest tracked fields (NULL is least). A ticket's first record starts a
    version, and so does each later one that differs from the record before it in a
    tracked field. A version is valid until the next one starts. Records without an id
    have no history.

    One shuffle by ticket serves all steps; a ticket has few records, one for each export
    it appears in, so no ticket makes a task large."""
    tracked = list(tracked)
    known = records.where(F.col("ticket_id").isNotNull()).repartition("ticket_id")
    # Structs compare field by field, with NULL first.
    one = known.groupBy("ticket_id", "loaded_at").agg(F.max(F.struct("last_update_time", *tracked)).alias("r"))
    by_load = Window.partitionBy("ticket_id").orderBy("loaded_at")
    now, before = F.struct(*[f"r.{c}" for c in tracked]), F.lag("now").over(by_load)
    changed = (one.select("ticket_id", "loaded_at", now.alias("now"))
                  .withColumn("before", before)
                  .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))))
    return changed.select(
        "ticket_id", *[F.col(f"now.{c}").alias(c) for c in tracked],
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
        F.lead("loaded_at").over(by_load).isNull().alias("is_current"))
