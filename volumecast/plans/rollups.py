"""Rollup jobs: daily counts, per-queue counts, previews, pivots and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.functions.columns import queue_bucket
from volumecast.operators import frames as fr
from volumecast.operators import rollup
from volumecast.operators.phases import three_phases, weekly_totals, whole_weeks
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.plans.workspace import TicketWorkspace


def build_daily_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Store the daily ticket-count rollup that the single-series views read."""
    return TicketWorkspace(spark, tables_dir, settings, reuse=False).daily()


def build_queue_daily_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Store daily ticket counts per queue bucket (the named queues and Other)."""
    return TicketWorkspace(spark, tables_dir, settings, reuse=False).queue_daily()


def all_groups_daily_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily counts for every raw ticket group, without folding into Other."""
    return TicketWorkspace(spark, tables_dir, settings).group_daily().select("ticket_group", "day", "y")


def daily_counts_preview(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Ten days of the daily rollup for a quick look (the earliest ten)."""
    daily = TicketWorkspace(spark, tables_dir, settings).daily()
    return daily.orderBy(F.col("day").asc_nulls_last()).limit(10)


def working_mode_daily_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily counts over the period of normal operation, ordered by day."""
    s = settings
    daily = TicketWorkspace(spark, tables_dir, s).daily()
    return fr.slice_days(daily, s.working_start, s.working_end).orderBy("day")


def queue_volume(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Tickets per queue bucket, ordered by the bucket's row count, busiest first."""
    s = settings
    g = TicketWorkspace(spark, tables_dir, s).group_daily()
    return (g.groupBy(queue_bucket("ticket_group", s.named_queues, s.other_queue).alias("series"))
             .agg(F.sum("y").cast("long").alias("cnt"), F.sum("rows").alias("_rows"))
             .orderBy(F.desc("_rows"), "series").drop("_rows"))


def queue_daily_pivot(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per day with a count column per queue bucket (q1, q2, other)."""
    s = settings
    q = TicketWorkspace(spark, tables_dir, s).queue_daily()
    return rollup.pivot_series(q, list(s.queue_buckets), ["q1", "q2", "other"]).orderBy("day")


def dense_queue_daily_series(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Gap-free daily counts per queue bucket over the working period, 0 on empty days."""
    s = settings
    q = TicketWorkspace(spark, tables_dir, s).queue_daily()
    return rollup.dense_daily_series(q, list(s.queue_buckets), s.working_start, s.working_end)


def approx_distinct_tickets_by_queue_day(spark: SparkSession, tables_dir: str,
                                         settings: Settings = DEFAULTS) -> DataFrame:
    """Estimated distinct tickets per queue bucket and day (HyperLogLog++)."""
    s = settings
    t = TicketWorkspace(spark, tables_dir, s).tickets()
    return rollup.approx_distinct_by_series_day(t, s.named_queues, s.other_queue)


def calendar_holiday_flags(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-queue daily counts with the company holiday flag and name from the work calendar."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    q = ws.queue_daily().where(F.col("day").isNotNull())
    return fr.attach_calendar_flags(q, ws.table("work_calendar"), s.company_calendar)


def frame_specs(s: Settings) -> list[fr.FrameSpec]:
    """The ten frames the models read."""
    F_ = fr.FrameSpec
    return [
        F_("working_mode", False, s.working_start, s.working_end),
        F_("training", False, s.train_start, s.train_end),
        F_("testing", False, s.test_start, s.test_end),
        F_("cal_training", False, s.train_start, s.cal_train_end, True, True),
        F_("cal_testing", False, s.test_start, s.test_end, True, True),
        F_("cal_forecasting", False, s.test_start, s.test_end, False, True),
        F_("cal_grp_training", True, s.train_start, s.cal_train_end, True, True),
        F_("cal_grp_testing", True, s.test_start, s.grp_test_end, True, True),
        F_("cal_grp_forecasting", True, s.test_start, s.grp_test_end, False, True),
        F_("grp_training", True, None, s.as_of),
    ]


def model_frames(ws: TicketWorkspace) -> dict[str, DataFrame]:
    """The ten frames by name, cut from the stored rollups."""
    s = ws.settings
    out = {}
    for spec in frame_specs(s):
        src = ws.queue_daily() if spec.by_series else ws.daily()
        out[spec.name] = fr.cut_frame(src, spec, s.holidays)
    return out


def publish_model_frames(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Store each frame under its name for later jobs (see ``TicketWorkspace.saved``) and return
    all ten in one long table (frame, series, ts, y, is_holiday)."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    for name, df in model_frames(ws).items():
        ws.save(f"frames/{name}", df)
    return fr.frames_long(ws.daily(), ws.queue_daily(), frame_specs(settings), settings.holidays)


def holiday_day_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Holiday days in the holiday training and testing frames, as a check of the flag."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    frames = model_frames(ws)
    parts = [fr.holiday_day_count(frames[n]).select(F.lit(n).alias("frame"), "n")
             for n in ("cal_training", "cal_testing")]
    return parts[0].unionByName(parts[1])


def queue_weekday_profile(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Average tickets per weekday and queue bucket over the working period, days
    without tickets counted as 0: the weekly shape the forecasters learn.

    Columns: series, weekday (0 = Monday), days, tickets, avg_tickets, share of the
    queue's tickets on that weekday."""
    s = settings
    q = TicketWorkspace(spark, tables_dir, s).queue_daily()
    dense = rollup.dense_daily_series(q, list(s.queue_buckets), s.working_start, s.working_end)
    per = (dense.groupBy("series", F.weekday("day").alias("weekday"))
                .agg(F.count(F.lit(1)).alias("days"), F.sum("y").cast("long").alias("tickets")))
    total = per.groupBy("series").agg(F.sum("tickets").alias("_total"))
    return (per.join(total, "series")
               .select("series", "weekday", "days", "tickets",
                       (F.col("tickets") / F.col("days")).alias("avg_tickets"),
                       F.when(F.col("_total") > 0, F.col("tickets") / F.col("_total"))
                        .otherwise(F.lit(0.0)).alias("share"))
               .orderBy("series", "weekday"))


def queue_backlog(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Open tickets per queue bucket at the end of each day of the working period,
    from each ticket's latest export record, with the day's opened and closed counts."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    # The event table is small (queues x days); storing it keeps the ticket scan to one pass.
    events = ws.save("backlog_events", rollup.backlog_events(ws.tickets(), s.named_queues, s.other_queue))
    return rollup.backlog_from_events(events, s.working_start, s.working_end)


def queue_mix_shift(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each queue bucket's share of the month's tickets against its share in the same
    month a year earlier: a routing change shows as a shift before it distorts the
    per-queue models. Works on the stored rollup (queues x months rows).

    Columns: series, month (its first day), tickets, share, prev_year_share, shift."""
    q = TicketWorkspace(spark, tables_dir, settings).queue_daily().where(F.col("day").isNotNull())
    per = (q.groupBy("series", F.trunc("day", "month").alias("month"))
            .agg(F.sum("y").cast("long").alias("tickets")))
    total = per.groupBy("month").agg(F.sum("tickets").alias("_total"))
    shares = per.join(total, "month").select(
        "series", "month", "tickets",
        F.when(F.col("_total") > 0, F.col("tickets") / F.col("_total")).alias("share"))
    prev = shares.select("series", F.add_months("month", 12).alias("month"),
                         F.col("share").alias("prev_year_share"))
    return (shares.join(prev, ["series", "month"], "left")
                  .select("series", "month", "tickets", "share", "prev_year_share",
                          (F.col("share") - F.col("prev_year_share")).alias("shift"))
                  .orderBy("series", "month"))


def working_period_detection(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The two lasting changes in the weekly volume of each queue, and of all queues together,
    as three phases; the middle one is the period of normal operation to train on."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    first, last = ws.group_daily().agg(F.min("day"), F.max("day")).first()
    monday, weeks = whole_weeks(first, last) if first else (settings.as_of, 0)
    queues = ws.queue_daily()
    daily = queues.unionByName(queues.groupBy("day").agg(F.sum("y").alias("y")).withColumn("series", F.lit("All")))
    phases = three_phases(weekly_totals(daily, monday, max(weeks, 1)), weeks)
    start = F.date_add(F.lit(monday), (7 * F.col("first_week")).cast("int"))
    return phases.select("series", "phase", start.alias("first_day"),
                         F.date_add(start, (7 * F.col("weeks") - 1).cast("int")).alias("last_day"), "weeks", "weekly_mean")
