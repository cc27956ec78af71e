"""Report tables: forecast-versus-actual timelines and prediction-log summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volumecast.functions.columns import day_of, round_to_long


def order_series(df: DataFrame) -> DataFrame:
    """Final ordering of a series table: by series (when present), then time."""
    keys = [c for c in ("series", "day", "ts") if c in df.columns]
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows for a quick look, the first ones in series and time order, so a
    preview is the same on every run."""
    return order_series(df).limit(n)


def top_features(importance: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` highest-ranked features of each series, by series and rank."""
    keys = [c for c in importance.columns if c not in ("rank", "feature", "score")]
    return importance.where(F.col("rank") <= k).orderBy(*keys, "rank")


def metrics_for_series(metrics: DataFrame, series: str) -> DataFrame:
    """Evaluation rows of one series."""
    return metrics.where(F.col("series") == series)


def recent_history(frame: DataFrame, after: date, series: str | None = None) -> DataFrame:
    """Frame rows strictly after ``after``, optionally for one series."""
    rows = frame.where(F.col("ts") > F.lit(after).cast("timestamp_ntz"))
    return rows.where(F.col("series") == series) if series is not None else rows


def forecast_timeline(train: DataFrame, test: DataFrame, preds: Mapping[str, DataFrame],
                      after: date, start: date, end: date, series: str | None = None) -> DataFrame:
    """Chart rows: recent training days stacked on test days with each model's forecast.

    Part (a) is the training rows after ``after`` with ``training = y``. Part (b)
    is the test rows of [start, end] with ``testing = y`` and one column per
    model holding its prediction at the same timestamp, or NULL. The result is
    the distinct union ordered by ts; forecast-only days are absent because
    the filter is on the actual rows. With ``series`` set, both frames and the
    predictions are narrowed to that series and the series column is dropped.
    """
    names = list(preds)
    keys = ["ts"]
    if series is not None:
        train = train.where(F.col("series") == series)
        test = test.where(F.col("series") == series)
        preds = {k: v.where(F.col("series") == series) for k, v in preds.items()}
    a = recent_history(train, after).select(
        "ts", F.col("y").cast("long").alias("training"),
        F.lit(None).cast("long").alias("testing"),
        *[F.lit(None).cast("double").alias(n) for n in names])
    b = test.where(F.to_date("ts").between(F.lit(start), F.lit(end))).select(
        "ts", F.col("y").cast("long").alias("testing"))
    for n in names:
        p = preds[n].select(*keys, F.col("forecast").alias(n))
        b = b.join(p, keys, "left")
    b = b.select("ts", F.lit(None).cast("long").alias("training"), "testing", *names)
    return a.unionByName(b).distinct().orderBy("ts", "training", "testing")


def latest_run(log: DataFrame, model: str, scope: str = "global") -> DataFrame:
    """Log rows of ``model`` from the latest run.

    ``scope="global"`` takes the latest run time over all models, as the monthly
    report does: if another model ran last, the result is empty.
    ``scope="model"`` takes the latest run of ``model`` itself."""
    mine = log.where(F.col("model") == model)
    base = log if scope == "global" else mine
    if scope not in ("global", "model"):
        raise ValueError("scope must be 'global' or 'model'")
    last = base.agg(F.max("run_ts").alias("_last"))
    return mine.join(last, F.col("run_ts") == F.col("_last"), "left_semi")


def next_month_totals(rows: DataFrame) -> DataFrame:
    """(series, next_month_tickets): summed forecasts per series, rounded half
    away from zero; NULL when every forecast is NULL. Ordered by series."""
    return (rows.groupBy("series")
                .agg(round_to_long(F.sum("forecast")).alias("next_month_tickets"))
                .orderBy("series"))


def latest_totals_per_model(log: DataFrame) -> DataFrame:
    """(model, series, run_ts, next_month_tickets) for each model's latest run.

    The latest run per model is a small aggregate joined back on (model,
    run_ts), which avoids shuffling the whole log by model."""
    last = log.groupBy("model").agg(F.max("run_ts").alias("run_ts"))
    rows = log.join(last, ["model", "run_ts"], "inner")
    return (rows.groupBy("model", "series", "run_ts")
                .agg(round_to_long(F.sum("forecast")).alias("next_month_tickets"))
                .select("model", "series", "run_ts", "next_month_tickets"))


def log_accuracy(log: DataFrame, actual: DataFrame, series: Iterable[str], as_of: date) -> DataFrame:
    """Error, bias and interval coverage of every logged run against actual counts.

    Log rows count once per distinct row; kept are listed series with a forecast
    for a day up to ``as_of``. A day without an actual row counts as 0."""
    rows = (log.where(F.col("series").isin(list(series)) & F.col("forecast").isNotNull()
                      & (day_of("ts") <= F.lit(as_of)))
               .distinct()
               .withColumn("day", day_of("ts")))
    act = actual.select("series", "day", F.col("y").alias("_y"))
    j = rows.join(act, ["series", "day"], "left").withColumn(
        "_y", F.coalesce(F.col("_y"), F.lit(0)).cast("double"))
    err = F.col("forecast") - F.col("_y")
    lo, up = F.col("lower_bound"), F.col("upper_bound")
    return (j.groupBy("model", "run_ts", "series")
             .agg(F.count(F.lit(1)).alias("n_days"),
                  F.avg(F.abs(err)).alias("mae"),
                  F.avg(err).alias("bias"),
                  F.avg(F.when(lo.isNotNull() & up.isNotNull(),
                               F.when((lo <= F.col("_y")) & (F.col("_y") <= up), 1.0)
                                .otherwise(0.0))).alias("coverage")))


def run_totals_vs_actual(log: DataFrame, actual: DataFrame, series: Iterable[str],
                         as_of: date) -> DataFrame:
    """Each complete run's forecast total per series beside the actual total
    over the same days. Only runs whose last day is on or before ``as_of``."""
    rows = log.where(F.col("series").isin(list(series))).distinct().withColumn("day", day_of("ts"))
    done = (rows.groupBy("model", "run_ts").agg(F.max("day").alias("_last"))
                .where(F.col("_last") <= F.lit(as_of)).drop("_last"))
    per_day = (rows.join(done, ["model", "run_ts"], "left_semi")
                   .groupBy("model", "run_ts", "series", "day")
                   .agg(F.sum("forecast").alias("_f")))
    act = actual.select("series", "day", F.col("y").alias("_y"))
    j = per_day.join(act, ["series", "day"], "left")
    return (j.groupBy("model", "run_ts", "series")
             .agg(F.count(F.lit(1)).alias("n_days"),
                  F.sum("_f").alias("forecast_total"),
                  F.coalesce(F.sum("_y"), F.lit(0)).cast("long").alias("actual_total")))


def forecast_revisions(log: DataFrame) -> DataFrame:
    """How each forecast day changed between consecutive runs of a model.

    Log rows count once per distinct row. For every (model, series, day) forecast
    by more than one run, each later run gives one row with its forecast, the
    previous run's forecast and the revision between them. The window holds the
    runs covering one day, which is bounded by the horizon, not by the log."""
    rows = log.select("model", "series", "ts", "run_ts", "forecast").distinct()
    w = Window.partitionBy("model", "series", "ts").orderBy("run_ts")
    prev = rows.select("*", F.lag("run_ts").over(w).alias("previous_run_ts"),
                       F.lag("forecast").over(w).alias("previous_forecast"))
    return (prev.where(F.col("previous_run_ts").isNotNull())
                .select("model", "series", "ts", "run_ts", "forecast", "previous_run_ts", "previous_forecast",
                        (F.col("forecast") - F.col("previous_forecast")).alias("revision")))


def compare_replayed(runs: DataFrame, actual: DataFrame, last_day: date) -> DataFrame:
    """Logged against replayed forecasts per (run_ts, series).

    ``runs``: run_ts, series, day, both forecasts (``logged``, ``replayed``) and the logged
    bounds (``_low``, ``_high``). Only days with both forecasts count. Errors are taken against
    ``actual`` (series, day, y; absent days are 0) up to ``last_day``; figures over no rows
    are NULL."""
    both = F.col("logged").isNotNull() & F.col("replayed").isNotNull()
    known = both & (F.col("day") <= F.lit(last_day))
    y = F.coalesce("y", F.lit(0))
    inside = F.when(F.col("replayed").between(F.col("_low"), F.col("_high")), 1.0).otherwise(0.0)
    return (runs.join(actual.select("series", "day", "y"), ["series", "day"], "left")
                .groupBy("run_ts", "series")
                .agg(F.count(F.when(both, 1)).alias("n_days"),
                     F.sum(F.when(both, F.col("logged"))).alias("logged_total"),
                     F.sum(F.when(both, F.col("replayed"))).alias("replayed_total"),
                     F.avg(F.when(both, F.abs(F.col("logged") - F.col("replayed")))).alias("mean_abs_diff"),
                     F.avg(F.when(both & F.col("_low").isNotNull() & F.col("_high").isNotNull(), inside)).alias("inside_bounds"),
                     F.avg(F.when(known, F.abs(F.col("logged") - y))).alias("logged_mae"),
                     F.avg(F.when(known, F.abs(F.col("replayed") - y))).alias("replayed_mae")))
