"""The monthly job and the prediction-log reports.

The job retrains the per-queue model on all history, forecasts the next 30
days, appends them to the prediction log under the run's timestamp and reports
the totals per queue. Each (model, run) is its own key of the write-once log,
so a retry with the same run timestamp supersedes that run's rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.functions.calendar import month_starts
from volumecast.operators import forecast as fc
from volumecast.operators import reports as rp
from volumecast.plans.forecasting import KEYS, fit_queue_all_history, fit_queue_holiday, fit_single, report_model
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.plans.workspace import TicketWorkspace
from volumecast.sources.store import append_prediction_log, read_latest_run


def monthly_retrain(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Refresh the per-queue rollup, refit on all history up to ``as_of`` and replace
    the stored monthly model."""
    ws = TicketWorkspace(spark, tables_dir, settings, reuse=False)
    model = fit_queue_all_history(ws, save=True)
    return model.select(*KEYS, *fc.MODEL_COLUMNS)


def extract_predictions(spark: SparkSession, model: DataFrame, log_path: str, run_ts: datetime,
                        model_name: str, settings: Settings = DEFAULTS,
                        scope: str = "global") -> DataFrame:
    """Forecast the horizon from a stored model, append it to the prediction log and
    return next-month totals per series from the log's latest run.

    ``scope="global"`` reads the run with the latest timestamp over all models,
    as the monthly report is written; ``scope="model"`` reads this model's own
    latest run."""
    s = settings
    pred = fc.forecast_horizon(model, KEYS, s.horizon, s.horizon_level)
    append_prediction_log(pred, log_path, model_name, run_ts)
    run = read_latest_run(spark, log_path, model_name if scope == "model" else None)
    return rp.next_month_totals(run.where(F.col("model") == model_name))


def run_monthly_cycle(ws: TicketWorkspace, log_path: str, run_ts: datetime | None = None) -> DataFrame:
    """Retrain, forecast, log and total: the scheduled run. Safe to retry. The totals are
    stored with the model, for whatever sends the report."""
    s = ws.settings
    model = fit_queue_all_history(ws, save=True)
    totals = extract_predictions(ws.spark, model, log_path, run_ts or s.run_ts, s.production_model,
                                 s, scope="model")
    return ws.catalog().save_report(s.model_names["queue"], "totals", totals).orderBy("series")


def stored_reports(ws: TicketWorkspace) -> DataFrame:
    """All reports stored with models, one row per (name, report, series, item). Reads
    neither tickets nor models; the single-series models have no series."""
    cat = ws.catalog()
    series = F.when(F.col("series") != ws.settings.single_series, F.col("series")).alias("series")
    importance = cat.reports("importance").select(
        "name", F.lit("importance").alias("report"), series, F.col("feature").alias("item"), F.col("score").alias("value"))
    metrics = cat.reports("metrics").select("name", F.lit("metrics").alias("report"), series, F.col("metric").alias("item"), "value")
    totals = cat.reports("totals").select(
        "name", F.lit("totals").alias("report"), "series", F.lit("next_month_tickets").alias("item"),
        F.col("next_month_tickets").cast("double").alias("value"))
    return importance.unionByName(metrics).unionByName(totals)


def saved_reports_lookup(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the training and monthly jobs, then read back what they stored with each model:
    feature importance, accuracy metrics and next month's totals."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    for name, with_holiday, end in (("simple", False, s.train_end), ("holiday", True, s.cal_train_end)):
        report_model(ws, s.model_names[name], *fit_single(ws, with_holiday), end, with_holiday)
    for name, kind in (("queue_holiday", "forecast"), ("anomaly", "anomaly")):
        report_model(ws, s.model_names[name], *fit_queue_holiday(ws, name, kind), s.cal_train_end, True)
    run_monthly_cycle(ws, ws.path("prediction_log"))
    return stored_reports(ws)


def latest_run_rows(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Prediction-log rows of the production model from the latest run in the log."""
    log = TicketWorkspace(spark, tables_dir, settings).table("forecast_log")
    return rp.latest_run(log, settings.production_model, "global")


def next_month_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Next-month totals per queue from the log's latest run, as the report states them."""
    return rp.next_month_totals(latest_run_rows(spark, tables_dir, settings))


def next_month_totals_per_model(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's latest run and that run's total forecast per series."""
    log = TicketWorkspace(spark, tables_dir, settings).table("forecast_log")
    return rp.latest_totals_per_model(log)


def forecast_log_accuracy(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Error, bias and interval coverage of every logged run against actual tickets."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    return rp.log_accuracy(ws.table("forecast_log"), ws.queue_daily(), s.queue_buckets, s.as_of)


def run_total_vs_actual(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each complete logged run's 30-day total per queue beside the actual total."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    return rp.run_totals_vs_actual(ws.table("forecast_log"), ws.queue_daily(), s.queue_buckets, s.as_of)


def monthly_backfill_replay(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Replay the monthly job for every past month: refit on history before each run
    day, forecast 30 days and compare the totals with actuals. All refits come
    from one cumulative pass over the training rows."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    runs = month_starts(s.backfill_first_run, s.as_of)
    q = ws.queue_daily()
    dense = fc.training_days(q, KEYS, date.fromordinal(runs[-1].toordinal() - 1), None)
    models = fc.fit_expanding(dense, KEYS, runs, False)
    pred = fc.forecast_horizon(models, KEYS + ["origin"], s.horizon, s.horizon_level)
    pred = pred.select("series", "origin", F.to_date("ts").alias("day"), "forecast")
    act = q.select("series", "day", F.col("y").alias("_y"))
    j = pred.join(act, ["series", "day"], "left")
    return (j.groupBy(F.col("origin").alias("run_day"), "series")
             .agg(F.sum("forecast").alias("forecast_total"),
                  F.coalesce(F.sum("_y"), F.lit(0)).cast("long").alias("actual_total")))


def logged_forecast_parity(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Replay the production model's logged runs with the library's model and compare both
    forecasts with each other and with the actual tickets, per run and queue.

    Every run is refitted on the days before its own date, manual reruns included; all
    refits come from one pass over the training rows."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    log = (ws.table("forecast_log")
             .where((F.col("model") == s.production_model) & F.col("series").isin(list(s.queue_buckets))).distinct()
             .select("run_ts", "series", F.to_date("ts").alias("day"), F.to_date("run_ts").alias("origin"),
                     F.col("forecast").alias("logged"), F.col("lower_bound").alias("_low"), F.col("upper_bound").alias("_high")))
    # One date per logged run.
    origins = [r.origin for r in log.select("origin").distinct().collect()]
    q = ws.queue_daily()
    dense = fc.training_days(q, KEYS, max(origins, default=s.as_of) - timedelta(days=1))
    models = fc.fit_expanding(dense, KEYS, origins or [s.as_of], False)
    replayed = (fc.predict(models, log, KEYS + ["origin"]).withColumnRenamed("forecast", "replayed")
                  .drop("lower_bound", "upper_bound"))
    return rp.compare_replayed(replayed, q, s.as_of)


def prediction_log_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Audit of the prediction log: one row per (model, run) with its rows, exact
    duplicate rows, series, forecast days and the span it covers, for spotting
    reruns, double inserts and short horizons."""
    log = TicketWorkspace(spark, tables_dir, settings).table("forecast_log")
    per_row = (log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies")))
    per_series = (per_row.groupBy("model", "run_ts", "series")
                         .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                              F.min(F.to_date("ts")).alias("_first"), F.max(F.to_date("ts")).alias("_last"),
                              F.countDistinct(F.to_date("ts")).alias("_days"),
                              F.sum(F.when(F.col("forecast").isNull(), F.col("_copies")).otherwise(0))
                               .alias("_null_f")))
    return (per_series.groupBy("model", "run_ts")
                      .agg(F.sum("_rows").cast("long").alias("rows"),
                           (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("duplicate_rows"),
                           F.count(F.lit(1)).alias("series"),
                           F.min("_first").alias("first_day"), F.max("_last").alias("last_day"),
                           F.max("_days").cast("long").alias("max_days_per_series"),
                           F.sum("_null_f").cast("long").alias("null_forecasts")))


def forecast_revision_drift(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Revisions of each forecast day between consecutive logged runs of a model,
    to judge how stable the monthly forecasts are."""
    return rp.forecast_revisions(TicketWorkspace(spark, tables_dir, settings).table("forecast_log"))
