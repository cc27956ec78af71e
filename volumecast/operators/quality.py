"""Data-quality reports over the ticket table: rejects, per-file validation,
late arrivals and repeated exports.

Distinct counts are written as two-level aggregates (first by the finer key,
then by the report key) so that repeated rows are merged before the shuffle
and a file or queue holding a large share of rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumecast.functions.calendar import NAMED_QUEUES, OTHER_QUEUE
from volumecast.functions.columns import day_of, queue_bucket


def export_rejects(tickets: DataFrame) -> DataFrame:
    """Rows that cannot be counted (no ticket_id) or dated (no created_time), with
    the reason. Repeated rows stay repeated. Records read from CSV also carry the
    text of an id that does not parse (``bad_ticket_id``), which is a reason of its own."""
    bad_id = [F.col("bad_ticket_id")] if "bad_ticket_id" in tickets.columns else []
    reason = (F.when(F.col("ticket_id").isNull(), F.lit("missing_ticket_id"))
               .otherwise(F.lit("missing_created_time")))
    for text in bad_id:
        reason = F.when(text.isNotNull(), F.lit("unparseable_ticket_id")).otherwise(reason)
    return (tickets.where(F.col("ticket_id").isNull() | F.col("created_time").isNull())
                   .select("ticket_id", "ticket_group", "created_time", "source_file",
                           "loaded_at", *bad_id, reason.alias("reason")))


def export_file_summary(tickets: DataFrame) -> DataFrame:
    """Per source file: rows, missing ids and times, distinct ids, creation-day
    range and load-time range."""
    per_id = (tickets.groupBy("source_file", "ticket_id")
                     .agg(F.count(F.lit(1)).alias("_rows"),
                          F.sum(F.col("created_time").isNull().cast("long")).alias("_null_ct"),
                          F.min(day_of("created_time")).alias("_min_day"),
                          F.max(day_of("created_time")).alias("_max_day"),
                          F.min("loaded_at").alias("_lf"), F.max("loaded_at").alias("_lt")))
    return (per_id.groupBy("source_file")
                  .agg(F.sum("_rows").cast("long").alias("rows"),
                       F.sum(F.when(F.col("ticket_id").isNull(), F.col("_rows")).otherwise(0))
                        .cast("long").alias("null_ticket_ids"),
                       F.sum("_null_ct").cast("long").alias("null_created_times"),
                       F.count("ticket_id").alias("distinct_ticket_ids"),
                       F.min("_min_day").alias("min_created_day"),
                       F.max("_max_day").alias("max_created_day"),
                       F.min("_lf").alias("loaded_from"), F.max("_lt").alias("loaded_to")))


def late_arrivals(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                  other: str = OTHER_QUEUE) -> DataFrame:
    """Per source file: rows with an id, rows that arrived late, the earliest
    late day, and the (queue, day) pairs the late rows restated.

    A row is late when it was created before the first day of the month before
    the month it was loaded in: that month's report had already been issued."""
    cutoff = F.add_months(F.trunc("loaded_at", "month"), -1)
    late = (F.col("ticket_id").isNotNull() & F.col("created_time").isNotNull()
            & (F.col("created_time") < cutoff.cast("timestamp_ntz")))
    rows = tickets.select(
        "source_file",
        F.col("ticket_id").isNotNull().alias("_has_id"),
        late.alias("_late"),
        F.when(late, queue_bucket("ticket_group", keep, other)).alias("_q"),
        F.when(late, day_of("created_time")).alias("_d"))
    per_pair = (rows.groupBy("source_file", "_q", "_d")
                    .agg(F.sum(F.col("_has_id").cast("long")).alias("_ids"),
                         F.sum(F.col("_late").cast("long")).alias("_lates")))
    return (per_pair.groupBy("source_file")
                    .agg(F.sum("_ids").cast("long").alias("rows"),
                         F.sum("_lates").cast("long").alias("late_rows"),
                         F.min("_d").alias("earliest_late_day"),
                         F.count(F.when(F.col("_lates") > 0, F.lit(1))).alias("restated_days")))


def duplicate_impact(tickets: DataFrame, keep: Iterable[str] = NAMED_QUEUES,
                     other: str = OTHER_QUEUE) -> DataFrame:
    """Per (series, day): rows counted, distinct tickets and the extra rows that
    repeated exports add; only pairs with extra rows."""
    rows = (tickets.where(F.col("ticket_id").isNotNull() & F.col("created_time").isNotNull())
                   .select(queue_bucket("ticket_group", keep, other).alias("series"),
                           day_of("created_time").alias("day"), "ticket_id"))
    per_ticket = rows.groupBy("series", "day", "ticket_id").agg(F.count(F.lit(1)).alias("_n"))
    out = (per_ticket.groupBy("series", "day")
                     .agg(F.sum("_n").cast("long").alias("y"),
                          F.count(F.lit(1)).alias("distinct_tickets")))
    return (out.withColumn("extra_rows", F.col("y") - F.col("distinct_tickets"))
               .where(F.col("extra_rows") > 0))
