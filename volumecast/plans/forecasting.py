"""Forecasting jobs: fit, save, predict, explain and backtest the single-series
and per-queue forecasters, and the comparison tables behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.functions.columns import day_of, midnight_of, queue_bucket, round_to_long
from volumecast.operators import forecast as fc
from volumecast.operators.backlog import forecast_backlog
from volumecast.operators.methods import forecast_by_best_method
from volumecast.operators.reports import forecast_timeline
from volumecast.operators.workload import hour_profiles, spread_over_hours
from volumecast.plans.rollups import model_frames
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.plans.workspace import TicketWorkspace

KEYS = ["series"]


def _public(model: DataFrame, keep_series: bool = True) -> DataFrame:
    return model.select(*(KEYS if keep_series else []), *fc.MODEL_COLUMNS)


def _frame_rows(frame: DataFrame, with_y: bool = True) -> DataFrame:
    """A frame as model rows: series, day [, y], h."""
    cols = ["series", F.to_date("ts").alias("day")]
    if with_y:
        cols.append("y")
    cols.append(F.col("is_holiday").alias("h"))
    return frame.select(*cols)


# ------------------------------------------------------------------ fits

def fit_single(ws: TicketWorkspace, with_holiday: bool) -> tuple[DataFrame, DataFrame]:
    """Dense training rows and the saved single-series model (plain or holiday)."""
    s = ws.settings
    end = s.cal_train_end if with_holiday else s.train_end
    dense = fc.training_days(ws.single_series(), KEYS, end,
                             s.holidays if with_holiday else None, start=s.train_start)
    model = fc.fit(dense, KEYS, end, with_holiday)
    name = s.model_names["holiday" if with_holiday else "simple"]
    return dense, ws.catalog().save(name, "forecast", model)


def fit_queue_holiday(ws: TicketWorkspace, name_key: str = "queue_holiday",
                      kind: str = "forecast") -> tuple[DataFrame, DataFrame]:
    """Dense training rows and the saved per-queue holiday model."""
    s = ws.settings
    dense = fc.training_days(ws.queue_daily(), KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    model = fc.fit(dense, KEYS, s.cal_train_end, True)
    return dense, ws.catalog().save(s.model_names[name_key], kind, model)


def fit_queue_all_history(ws: TicketWorkspace, save: bool = False) -> DataFrame:
    """Per-queue model without holiday term on all history up to ``as_of``."""
    s = ws.settings
    model = fc.fit_daily(ws.queue_daily(), KEYS, s.as_of, None)
    if save:
        model = ws.catalog().save(s.model_names["queue"], "forecast", model)
    return model


def report_model(ws: TicketWorkspace, name: str, dense: DataFrame, model: DataFrame,
                 train_end, with_holiday: bool) -> tuple[DataFrame, DataFrame]:
    """Compute feature importance and backtest metrics and store both with the model."""
    cat = ws.catalog()
    imp = cat.save_report(name, "importance", fc.importance(model, KEYS, with_holiday))
    bt = fc.backtest(dense, KEYS, train_end, with_holiday, folds=ws.settings.backtest_folds,
                     horizon=ws.settings.horizon, level=ws.settings.score_level)
    met = cat.save_report(name, "metrics", fc.accuracy(bt, KEYS))
    return imp, met


def fit_simple_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train and save the plain single-series forecaster on total daily tickets."""
    _, model = fit_single(TicketWorkspace(spark, tables_dir, settings), False)
    return _public(model, keep_series=False)


def fit_holiday_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train and save the single-series forecaster with the company holiday flag."""
    _, model = fit_single(TicketWorkspace(spark, tables_dir, settings), True)
    return _public(model, keep_series=False)


def fit_queue_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train and save one holiday forecaster per queue bucket."""
    _, model = fit_queue_holiday(TicketWorkspace(spark, tables_dir, settings))
    return _public(model)


# ------------------------------------------------------------------ predictions

def simple_predictions(ws: TicketWorkspace, model: DataFrame | None = None) -> DataFrame:
    """The plain model's horizon after training, saved as a table."""
    s = ws.settings
    if model is None:
        _, model = fit_single(ws, False)
    pred = fc.forecast_horizon(model, KEYS, s.horizon, s.horizon_level)
    return ws.save("simple_forecast_predictions",
                   pred.select("ts", "forecast", "lower_bound", "upper_bound"))


def holiday_frame_predictions(ws: TicketWorkspace, model: DataFrame | None = None) -> DataFrame:
    """The holiday model at the days of the holiday forecasting frame, saved."""
    s = ws.settings
    if model is None:
        _, model = fit_single(ws, True)
    frame = model_frames(ws)["cal_forecasting"].withColumn("series", F.lit(s.single_series))
    pred = fc.predict(model, _frame_rows(frame, with_y=False), KEYS, s.score_level, "h")
    return ws.save("cal_forecast_predictions",
                   pred.select(midnight_of("day").alias("ts"), "forecast", "lower_bound", "upper_bound"))


def queue_frame_predictions(ws: TicketWorkspace, model: DataFrame | None = None) -> DataFrame:
    """The per-queue holiday model at the rows of the queue forecasting frame, saved."""
    s = ws.settings
    if model is None:
        _, model = fit_queue_holiday(ws)
    frame = model_frames(ws)["cal_grp_forecasting"]
    pred = fc.predict(model, _frame_rows(frame, with_y=False), KEYS, s.score_level, "h")
    return ws.save("group_cal_forecast_predictions",
                   pred.select("series", midnight_of("day").alias("ts"), "forecast",
                               "lower_bound", "upper_bound"))


def simple_forecast_horizon(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Total daily tickets for the 30 days after training, with a 90% interval."""
    return simple_predictions(TicketWorkspace(spark, tables_dir, settings))


def holiday_forecast_on_frame(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Holiday-model predictions at the days of the holiday forecasting frame."""
    return holiday_frame_predictions(TicketWorkspace(spark, tables_dir, settings))


def queue_forecast_on_frame(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-queue holiday-model predictions at the rows of the queue forecasting frame."""
    return queue_frame_predictions(TicketWorkspace(spark, tables_dir, settings))


def queue_forecast_horizon(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each queue's next 30 days from all history up to the last complete day."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    return fc.forecast_horizon(fit_queue_all_history(ws), KEYS, s.horizon, s.horizon_level)


def next_30_day_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How many tickets each queue will get in the 30 days after the last complete day."""
    ws = TicketWorkspace(spark, tables_dir, settings, store=False)
    pred = fc.forecast_horizon(fit_queue_all_history(ws), KEYS, settings.horizon, settings.horizon_level)
    return (pred.groupBy("series")
                .agg(round_to_long(F.sum("forecast")).alias("next_month_tickets"))
                .orderBy("series"))


def next_month_total_bounds(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The ticket total of the next 30 days per queue, and of all queues as series 'All',
    with a 90% interval for the total."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    daily = ws.queue_daily().unionByName(ws.daily().select(F.lit("All").alias("series"), "day", "y"))
    return fc.horizon_totals(fc.fit_daily(daily, KEYS, s.as_of, None), KEYS, s.horizon, s.horizon_level)


def all_groups_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Next 30 days for every raw ticket group at once, with 90% intervals."""
    s = settings
    g = TicketWorkspace(spark, tables_dir, s).group_daily()
    daily = g.where(F.col("ticket_group").isNotNull()).select(
        F.col("ticket_group").alias("series"), "day", "y")
    model = fc.fit_daily(daily, KEYS, s.as_of, None)
    return fc.forecast_horizon(model, KEYS, s.horizon, s.horizon_level)


def best_method_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Next 30 days for every raw ticket group, each by the method that did best in a backtest
    of its last 90 days."""
    s = settings
    g = TicketWorkspace(spark, tables_dir, s).group_daily()
    daily = g.where(F.col("ticket_group").isNotNull()).select(
        F.col("ticket_group").alias("series"), "day", "y")
    return forecast_by_best_method(daily, KEYS, s.as_of, s.backtest_folds, s.horizon)


# ------------------------------------------------------------------ experiments

def simple_forecast_experiment(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and save the plain model and its 30-day forecast, store its importance and
    metrics, and chart December training days against January actuals and forecasts."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    dense, model = fit_single(ws, False)
    report_model(ws, s.model_names["simple"], dense, model, s.train_end, False)
    pred = simple_predictions(ws, model)
    frames = model_frames(ws)
    return forecast_timeline(frames["training"], frames["testing"], {"forecast": pred},
                             s.timeline_after, s.timeline_start, s.timeline_end)


def holiday_forecast_experiment(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and save the holiday model and its frame predictions, store its importance
    and metrics, and compare January actuals with the plain and holiday forecasts."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    dense, model = fit_single(ws, True)
    report_model(ws, s.model_names["holiday"], dense, model, s.cal_train_end, True)
    cal_pred = holiday_frame_predictions(ws, model)
    simple_pred = simple_predictions(ws)
    frames = model_frames(ws)
    return forecast_timeline(frames["cal_training"], frames["cal_testing"],
                             {"simple_forecast": simple_pred, "cal_forecast": cal_pred},
                             s.timeline_after, s.timeline_start, s.timeline_end)


def queue_forecast_experiment(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and save the per-queue holiday models and their frame predictions, store
    importance and metrics, and chart the Other queue's December and January."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    dense, model = fit_queue_holiday(ws)
    report_model(ws, s.model_names["queue_holiday"], dense, model, s.cal_train_end, True)
    pred = queue_frame_predictions(ws, model)
    frames = model_frames(ws)
    return forecast_timeline(frames["cal_grp_training"], frames["cal_grp_testing"], {"forecast": pred},
                             s.timeline_after, s.timeline_start, s.timeline_end, series=s.other_queue)


# ------------------------------------------------------------------ diagnostics

def forecast_feature_importance(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank the per-queue holiday model's components by explained variation."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    _, model = fit_queue_holiday(ws)
    imp = fc.importance(model, KEYS, True)
    return ws.catalog().save_report(settings.model_names["queue_holiday"], "importance", imp)


def top_two_features(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The two most important features of each queue's forecaster."""
    imp = forecast_feature_importance(spark, tables_dir, settings)
    return imp.where(F.col("rank") < 3).orderBy("series", "rank")


def queue_backtest(ws: TicketWorkspace, with_holiday: bool = True) -> DataFrame:
    """Rolling-origin metrics of the per-queue forecaster (long format)."""
    s = ws.settings
    dense = fc.training_days(ws.queue_daily(), KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    bt = fc.backtest(dense, KEYS, s.cal_train_end, with_holiday, folds=s.backtest_folds,
                     horizon=s.horizon, level=s.score_level)
    return fc.accuracy(bt, KEYS)


def forecast_backtest_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest accuracy per queue of the per-queue holiday forecaster, stored with the model."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    return ws.catalog().save_report(settings.model_names["queue_holiday"], "metrics", queue_backtest(ws))


def series_metrics_lookup(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The backtest metrics of the Other queue."""
    m = forecast_backtest_metrics(spark, tables_dir, settings)
    return m.where(F.col("series") == settings.other_queue)


def holiday_feature_gain(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest metrics per queue with and without the holiday term, side by side."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    with_h = queue_backtest(ws, True).withColumnRenamed("value", "with_holiday")
    without = queue_backtest(ws, False).withColumnRenamed("value", "without_holiday")
    return (without.join(with_h, ["series", "metric"], "full")
                   .select("series", "metric", "without_holiday", "with_holiday"))


def single_series_backtest_metrics(spark: SparkSession, tables_dir: str,
                                   settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest accuracy of the plain and holiday single-series forecasters."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    out = []
    for label, with_h in (("simple", False), ("holiday", True)):
        end = s.cal_train_end if with_h else s.train_end
        dense = fc.training_days(ws.single_series(), KEYS, end, s.holidays if with_h else None,
                                 start=s.train_start)
        bt = fc.backtest(dense, KEYS, end, with_h, folds=s.backtest_folds, horizon=s.horizon,
                         level=s.score_level)
        out.append(fc.accuracy(bt, KEYS).select(F.lit(label).alias("model"), "metric", "value"))
    return out[0].unionByName(out[1])


def single_series_feature_importance(spark: SparkSession, tables_dir: str,
                                     settings: Settings = DEFAULTS) -> DataFrame:
    """Component ranking of the plain and holiday single-series forecasters."""
    ws = TicketWorkspace(spark, tables_dir, settings)
    out = []
    for label, with_h in (("simple", False), ("holiday", True)):
        _, model = fit_single(ws, with_h)
        imp = fc.importance(model, KEYS, with_h)
        out.append(imp.select(F.lit(label).alias("model"), "rank", "feature", "score"))
    return out[0].unionByName(out[1])


def model_catalog_listing(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the training jobs, then list the saved models with kind, series and range.
    The five fits are saved together in one write."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    single, queue = ws.single_series(), ws.queue_daily()
    plain = fc.fit_daily(single, KEYS, s.train_end, None, start=s.train_start)
    holiday = fc.fit_daily(single, KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    queue_holiday = fc.fit_daily(queue, KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    monthly = fc.fit_daily(queue, KEYS, s.as_of, None)
    names = s.model_names
    ws.catalog().save_many({
        names["simple"]: ("forecast", plain),
        names["holiday"]: ("forecast", holiday),
        names["queue_holiday"]: ("forecast", queue_holiday),
        names["queue"]: ("forecast", monthly),
        names["anomaly"]: ("anomaly", queue_holiday),
    })
    return ws.catalog().listing().where(F.col("name").isin(list(names.values())))


CALIBRATION_LEVELS = (0.5, 0.8, 0.9, 0.95, 0.99)


def interval_calibration(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest coverage of the per-queue holiday forecaster's intervals at several
    levels, against the nominal level: a calibrated model covers about ``level``
    of the fold days. One backtest gives the standard errors; each level is a
    column expression over them.

    Columns: series, level, days (fold days with an interval), coverage, gap
    (coverage - level)."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    dense = fc.training_days(ws.queue_daily(), KEYS, s.cal_train_end, s.holidays, start=s.train_start)
    bt = fc.backtest(dense, KEYS, s.cal_train_end, True, folds=s.backtest_folds,
                     horizon=s.horizon, level=s.score_level)
    se = (F.col("upper_bound") - F.col("forecast")) / F.lit(fc.z_value(s.score_level))
    rows = bt.where(F.col("upper_bound").isNotNull()).select(
        "series", F.abs(F.col("y") - F.col("forecast")).alias("_err"), se.alias("_se"))
    levels = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.lit(fc.z_value(lv)).alias("z"))
                                 for lv in CALIBRATION_LEVELS])).alias("_l")
    out = (rows.select("series", "_err", "_se", levels)
               .groupBy("series", F.col("_l.level").alias("level"))
               .agg(F.count(F.lit(1)).alias("days"),
                    F.avg(F.when(F.col("_err") <= F.col("_l.z") * F.col("_se"), 1.0).otherwise(0.0))
                     .alias("coverage")))
    return out.withColumn("gap", F.col("coverage") - F.col("level")).orderBy("series", "level")


def queue_share_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-queue forecasts for the 30 days after the last complete day beside the
    forecast of total tickets for the same days.

    Least squares is additive in the target when series share their training
    days, so the queue forecasts sum to the total forecast exactly then; the
    ``gap`` shows how far queue histories of different lengths pull them apart.
    Columns: series, ts, forecast, share (of the day's queue sum), queue_sum,
    total_forecast, gap (queue_sum - total_forecast)."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    queues = fc.forecast_horizon(fit_queue_all_history(ws), KEYS, s.horizon, s.horizon_level)
    total = fc.forecast_horizon(fc.fit_daily(ws.single_series(), KEYS, s.as_of, None), KEYS,
                                s.horizon, s.horizon_level)
    day_sum = queues.groupBy("ts").agg(F.sum("forecast").alias("queue_sum"))
    return (queues.join(day_sum, "ts")
                  .join(total.select("ts", F.col("forecast").alias("total_forecast")), "ts", "left")
                  .select("series", "ts", "forecast",
                          F.when(F.col("queue_sum") != 0, F.col("forecast") / F.col("queue_sum")).alias("share"),
                          "queue_sum", "total_forecast",
                          (F.col("queue_sum") - F.col("total_forecast")).alias("gap")))


def backlog_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each queue's open tickets on the next 30 days: today's that will still be open, and
    those expected to arrive and stay open."""
    s = settings
    lifetimes = (TicketWorkspace(spark, tables_dir, s).lifetimes().where(F.col("created") <= F.lit(s.as_of))
                 .withColumn("series", queue_bucket("ticket_group", s.named_queues, s.other_queue)))
    created = lifetimes.groupBy("series", F.col("created").alias("day")).agg(F.sum("n").alias("y"))
    arrivals = fc.forecast_horizon(fc.fit_daily(created, KEYS, s.as_of, None), KEYS, s.horizon, s.horizon_level)
    return forecast_backlog(lifetimes, arrivals.select("series", day_of("ts").alias("day"), "forecast"), s.as_of, s.horizon)


def hourly_workload_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Tickets and hours of handling work per raw ticket group for every hour of the next 30
    days: the daily forecasts, spread as each group's tickets were over the hours of that weekday."""
    tickets = (TicketWorkspace(spark, tables_dir, settings).tickets()
               .where(F.col("ticket_id").isNotNull() & (day_of("created_time") <= F.lit(settings.as_of)))
               .select(F.col("ticket_group").alias("series"), "created_time", "time_tracked"))
    return spread_over_hours(all_groups_forecast(spark, tables_dir, settings), hour_profiles(tickets))


def agent_load_forecast(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Forecast of daily tickets for each queue and assigned agent, to plan staffing below
    the queue level. Unassigned tickets count as an agent of their own (NULL)."""
    s = settings
    keys = ["queue", "agent"]
    daily = (TicketWorkspace(spark, tables_dir, s).tickets()
             .select(queue_bucket("ticket_group", s.named_queues, s.other_queue).alias("queue"), "agent",
                     day_of("created_time").alias("day"), "ticket_id")
             .groupBy(*keys, "day").agg(F.count("ticket_id").alias("y")))
    return fc.forecast_horizon(fc.fit_daily(daily, keys, s.as_of), keys, s.horizon, s.horizon_level)
