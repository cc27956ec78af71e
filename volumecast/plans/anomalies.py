"""Anomaly jobs: fit the per-queue detector, score later days, and the views,
explanations and replays built on the scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.functions.calendar import month_starts
from volumecast.functions.columns import day_of, holiday_flag, midnight_of, queue_bucket
from volumecast.operators import anomaly as an
from volumecast.operators import forecast as fc
from volumecast.operators.drivers import day_drivers
from volumecast.operators.outages import find_outages
from volumecast.operators.resistant import refit_resistant
from volumecast.plans.forecasting import KEYS, fit_queue_holiday, queue_backtest
from volumecast.plans.rollups import model_frames
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.plans.workspace import TicketWorkspace

SCORE_COLUMNS = ["series", "ts", "y", "forecast", "lower_bound", "upper_bound", "is_anomaly", "z_score"]


def _scores(scored: DataFrame) -> DataFrame:
    return scored.select("series", midnight_of("day").alias("ts"), F.col("y").cast("double").alias("y"),
                         "forecast", "lower_bound", "upper_bound", "is_anomaly", "z_score")


def fit_detector(ws: TicketWorkspace) -> tuple[DataFrame, DataFrame]:
    """The per-queue detector: the holiday forecaster saved as kind 'anomaly'."""
    return fit_queue_holiday(ws, "anomaly", "anomaly")


def test_rows(ws: TicketWorkspace) -> DataFrame:
    """The observed queue-days of the test window."""
    frame = model_frames(ws)["cal_grp_testing"]
    return frame.select("series", F.to_date("ts").alias("day"), "y", F.col("is_holiday").alias("h"))


def score_queue_days(ws: TicketWorkspace, detector: DataFrame | None = None) -> DataFrame:
    """Score the observed queue-days of the test window and save the results."""
    s = ws.settings
    if detector is None:
        _, detector = fit_detector(ws)
    scored = fc.score_anomalies(detector, test_rows(ws), KEYS, s.score_level, "y", "h")
    # Stored under the detector's name: models and result tables are kept apart.
    return ws.save(s.model_names["anomaly"], _scores(scored))


def fit_anomaly_detector(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train and save the unsupervised per-queue detector with the holiday flag."""
    _, model = fit_detector(TicketWorkspace(spark, tables_dir, settings))
    return model.select(*KEYS, *fc.MODEL_COLUMNS)


def queue_anomaly_detection(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each queue's observed test days against the 95% interval and save them."""
    return score_queue_days(TicketWorkspace(spark, tables_dir, settings))


def outage_resistant_anomaly_detection(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score the same queue-days with a detector that outage days in its training period
    cannot distort, beside the plain detector's flags."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    level = settings.score_level
    dense, plain = fit_detector(ws)
    rows = (fc.score_anomalies(plain, test_rows(ws), KEYS, level, "y", "h")
            .select("series", "day", "y", "h", F.col("is_anomaly").alias("plain_anomaly")))
    scored = fc.score_anomalies(refit_resistant(plain, dense, KEYS), rows, KEYS, level, "y", "h")
    return scored.select("series", midnight_of("day").alias("ts"), F.col("y").cast("double").alias("y"), "forecast",
                         "lower_bound", "upper_bound", "is_anomaly", "z_score", "plain_anomaly")


def other_queue_anomalies(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Flagged days of the Other queue."""
    return an.anomaly_rows(queue_anomaly_detection(spark, tables_dir, settings), settings.other_queue)


def anomaly_counts_by_queue(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Flagged days per queue, most first."""
    return an.anomaly_counts(queue_anomaly_detection(spark, tables_dir, settings))


def anomaly_overlay(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Chart rows for the second named queue: actuals, forecast and a marker on flagged days."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    scored = score_queue_days(ws)
    return an.anomaly_overlay(model_frames(ws)["cal_grp_testing"], scored, settings.named_queues[1])


def anomaly_feature_importance(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The two most important features of each queue's detector."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    _, model = fit_detector(ws)
    imp = ws.catalog().save_report(settings.model_names["anomaly"], "importance",
                                   fc.importance(model, KEYS, True))
    return imp.where(F.col("rank") < 3).orderBy("series", "rank")


def anomaly_detector_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest metrics of the detector for the first named queue."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    met = ws.catalog().save_report(settings.model_names["anomaly"], "metrics", queue_backtest(ws))
    return met.where(F.col("series") == settings.named_queues[0])


#: Ticket fields that may explain an anomalous day.
DRIVER_DIMENSIONS = ("ticket_group", "source", "type", "product", "category", "contact_id")


def anomaly_day_drivers(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What made each flagged queue-day unusual: per ticket field, the five values whose counts
    differ most from the same weekday of the eight weeks before."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    flagged = score_queue_days(ws).where("is_anomaly").select("series", F.to_date("ts").alias("day"))
    tickets = (ws.tickets().where(F.col("ticket_id").isNotNull())
                 .select(queue_bucket("ticket_group", s.named_queues, s.other_queue).alias("series"),
                         day_of("created_time").alias("day"), *DRIVER_DIMENSIONS))
    return day_drivers(tickets, flagged, DRIVER_DIMENSIONS)


def all_groups_anomaly_scan(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag anomalous test days for every raw ticket group at once, days without
    tickets included (scored as 0)."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    daily = (ws.group_daily().where(F.col("ticket_group").isNotNull())
               .select(F.col("ticket_group").alias("series"), "day", "y"))
    model = fc.fit_daily(daily, KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    grid = model.select("series", F.explode(F.sequence(F.lit(s.test_start), F.lit(s.grp_test_end))).alias("day"))
    obs = daily.where(F.col("day").between(F.lit(s.test_start), F.lit(s.grp_test_end)))
    rows = (grid.join(obs, ["series", "day"], "left")
                .select("series", "day", F.coalesce("y", F.lit(0)).alias("y"),
                        holiday_flag("day", s.holidays).alias("h")))
    return _scores(fc.score_anomalies(model, rows, KEYS, s.score_level, "y", "h"))


def outage_incident_scan(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The outages of every raw ticket group: stretches of up to 24 hours with far more
    tickets than the eight weeks before suggest."""
    found = find_outages(TicketWorkspace(spark, tables_dir, settings).group_hourly(), "ticket_group")
    day, hour = F.date_from_unix_date((F.col("hour") / 24).cast("int")), F.col("hour") % 24
    return found.select("ticket_group", (midnight_of(day) + F.make_dt_interval(hours=hour)).alias("start_ts"),
                        "hours", "y", "expected", "score")


def monthly_anomaly_replay(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score every month's observed queue-days with a detector refitted on the days
    before that month only. All refits come from one cumulative pass."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    months = month_starts(s.replay_first_month, s.as_of)
    q = ws.queue_daily()
    last_train = date.fromordinal(months[-1].toordinal() - 1)
    dense = fc.training_days(q, KEYS, last_train, s.holidays)
    models = fc.fit_expanding(dense, KEYS, months, True)
    rows = (q.where(F.col("day").between(F.lit(months[0]), F.lit(s.as_of)))
             .select("series", "day", "y", holiday_flag("day", s.holidays).alias("h"),
                     F.trunc("day", "month").alias("origin")))
    scored = fc.score_anomalies(models, rows, KEYS + ["origin"], s.score_level, "y", "h")
    return _scores(scored)
