"""Per-series linear forecaster with weekday levels, a trend and an optional
holiday term, fitted for any number of series in one distributed plan.

Model, for each series::

    y = level[weekday] + trend * t + holiday * h + error

``t`` counts days since the series' first training day and ``h`` is a 0/1
feature. Training rows are every day from the series' first observed day to
``train_end``; days without a row count as y = 0.

Fitting is exact least squares from additive sufficient statistics. Sums and
cross-products are aggregated per (series, weekday), centred within each
weekday and added up per series; by the Frisch-Waugh-Lovell theorem the slopes
then solve a 2x2 system and each weekday level is its weekday mean minus the
slope terms. Because the statistics add up, refits on growing histories
(backtest folds, monthly replays) are cumulative sums over periods rather than
one pass per refit.

Coefficients the data cannot identify are 0: no trend when every weekday was
seen once, no holiday term when the flag is constant within weekdays or
collinear with the trend. A weekday never trained gives a NULL forecast.
``sigma`` is the residual standard error with (rows - coefficients) degrees of
freedom, NULL when none are left. Prediction intervals are normal:
forecast -/+ z * sigma * sqrt(1 + x0' (X'X)^-1 x0).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volumecast.functions.columns import holiday_flag, midnight_of

WEEKDAYS = 7
_EPS = 1e-9

# Columns of a fitted model that describe it to a user; the others are the
# statistics that prediction and importance need.
MODEL_COLUMNS = ["n_rows", "train_start", "train_end", "weekday_levels", "trend", "holiday", "sigma"]


def z_value(level: float) -> float:
    """Two-sided standard normal quantile for a central interval of ``level``."""
    if not 0 < level < 1:
        raise ValueError(f"level must be in (0, 1), got {level}")
    return NormalDist().inv_cdf((1 + level) / 2)


def _lit_date(d: date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


# ------------------------------------------------------------------ training rows

def training_days(daily: DataFrame, keys: Sequence[str], train_end: date,
                  holidays: Sequence[date] | None = None, start: date | None = None) -> DataFrame:
    """Dense training rows: ``keys, day, y, h, t, train_start``.

    ``daily`` holds ``keys, day, y`` with at most one row per (keys, day), as a
    rollup does. Each series runs from its first observed day (on or after
    ``start``) to ``train_end``; missing days get y = 0. ``h`` is the holiday
    flag of ``holidays`` (0 without a list), also on filled days.

    One window per series, ordered by day, gives each observed day the next
    observed day; the row then emits itself and the empty days up to the next
    one (or to ``train_end``). That is a single shuffle by series, and the
    aggregates that follow group by the series keys first, so Spark needs no
    further exchange. A series has at most one row per calendar day, so the
    work per series is bounded by the calendar, not by its ticket volume.
    """
    keys = list(keys)
    cond = F.col("day").isNotNull() & (F.col("day") <= F.lit(train_end))
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start))
    w = Window.partitionBy(*keys).orderBy("day")
    obs = daily.where(cond).select(
        *keys, "day", F.col("y").cast("long").alias("y"),
        F.min("day").over(w).alias("train_start"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(train_end)).alias("_until"))
    dense = obs.select(*keys, "y", "train_start",
                       F.posexplode(F.sequence("day", "_until")).alias("_pos", "day"))
    return dense.select(
        *keys, "day",
        F.when(F.col("_pos") == 0, F.col("y")).otherwise(F.lit(0).cast("long")).alias("y"),
        holiday_flag("day", holidays or ()).alias("h"),
        F.datediff("day", "train_start").alias("t"),
        "train_start")


# ------------------------------------------------------------------ statistics

_STATS = ["n", "st", "sh", "sy", "stt", "shh", "sth", "sty", "shy", "syy"]


def weekday_stats(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums and cross-products of (t, h, y) per (keys, weekday). Additive."""
    t, h, y = (F.col(c).cast("double") for c in ("t", "h", "y"))
    return (dense.withColumn("w", F.weekday("day"))
                 .groupBy(*keys, "w")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(t).alias("st"), F.sum(h).alias("sh"), F.sum(y).alias("sy"),
                      F.sum(t * t).alias("stt"), F.sum(h * h).alias("shh"),
                      F.sum(t * h).alias("sth"), F.sum(t * y).alias("sty"),
                      F.sum(h * y).alias("shy"), F.sum(y * y).alias("syy"),
                      F.min("train_start").alias("train_start")))


def solve(stats: DataFrame, keys: Sequence[str], train_end: date | Column,
          with_holiday: bool) -> DataFrame:
    """Least-squares coefficients from per-(keys, weekday) statistics.

    One row per key: the user-facing columns of ``MODEL_COLUMNS`` plus the
    statistics used by ``predict`` and ``importance``."""
    keys = list(keys)
    n = F.col("n").cast("double")

    def centred(a: str, b: str) -> Column:
        return F.col("s" + a + b) - F.col("s" + a) * F.col("s" + b) / n

    per_w = stats.select(
        *keys, "w", "n", "train_start", "st", "sh", "stt", "shh",
        (F.col("st") / n).alias("mt"), (F.col("sh") / n).alias("mh"), (F.col("sy") / n).alias("my"),
        centred("t", "t").alias("ctt"), centred("h", "h").alias("chh"),
        centred("t", "h").alias("cth"), centred("t", "y").alias("cty"),
        centred("h", "y").alias("chy"), centred("y", "y").alias("cyy"))

    def by_weekday(c: str) -> Column:
        return F.array(*[F.max(F.when(F.col("w") == k, F.col(c))) for k in range(WEEKDAYS)])

    g = per_w.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("weekdays_seen"),
        F.min("train_start").alias("train_start"),
        *[F.sum(c).alias(c.upper()) for c in ("ctt", "chh", "cth", "cty", "chy", "cyy")],
        F.sum("st").alias("sum_t"), F.sum("stt").alias("sum_tt"),
        F.sum("sh").alias("sum_h"), F.sum("shh").alias("sum_hh"),
        by_weekday("n").alias("wk_n"), by_weekday("mt").alias("wk_t"),
        by_weekday("mh").alias("wk_h"), by_weekday("my").alias("wk_y"))

    ctt, chh, cth, cty, chy, cyy = (F.col(c) for c in ("CTT", "CHH", "CTH", "CTY", "CHY", "CYY"))
    det = ctt * chh - cth * cth
    has_t = ctt > F.lit(_EPS)
    has_h = (F.lit(with_holiday) & has_t & (chh > F.lit(_EPS))
             & (det > F.lit(_EPS) * ctt * chh))
    g = g.select("*", det.alias("det"), has_t.alias("has_trend"), has_h.alias("has_holiday"))
    det, has_t, has_h = F.col("det"), F.col("has_trend"), F.col("has_holiday")
    b = (F.when(has_h, (cty * chh - chy * cth) / det)
          .when(has_t, cty / ctt).otherwise(F.lit(0.0)))
    c = F.when(has_h, (chy * ctt - cty * cth) / det).otherwise(F.lit(0.0))
    g = g.select("*", b.alias("trend"), c.alias("_c"))
    b, c = F.col("trend"), F.col("_c")
    rss = F.greatest(cyy - b * cty - c * chy, F.lit(0.0))
    dof = (F.col("n_rows") - F.col("weekdays_seen")
           - has_t.cast("long") - has_h.cast("long"))
    levels = F.array(*[F.get("wk_y", k) - b * F.get("wk_t", k) - c * F.get("wk_h", k)
                       for k in range(WEEKDAYS)])
    return g.select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        "train_start",
        _lit_date(train_end).alias("train_end"),
        levels.alias("weekday_levels"),
        b.alias("trend"),
        (c if with_holiday else F.lit(None).cast("double")).alias("holiday"),
        F.when(dof > 0, F.sqrt(rss / dof)).alias("sigma"),
        F.col("wk_n").cast("array<long>").alias("wk_n"), "wk_t", "wk_h",
        ctt.alias("ctt"), chh.alias("chh"), cth.alias("cth"), "det",
        "has_trend", "has_holiday", "sum_t", "sum_tt", "sum_h", "sum_hh")


def fit(dense: DataFrame, keys: Sequence[str], train_end: date, with_holiday: bool) -> DataFrame:
    """Fit one model per key on dense training rows (see ``training_days``)."""
    return solve(weekday_stats(dense, keys), keys, train_end, with_holiday)


def fit_daily(daily: DataFrame, keys: Sequence[str], train_end: date,
              holidays: Sequence[date] | None = None, start: date | None = None) -> DataFrame:
    """Fill and fit in one call. ``holidays=None`` fits without a holiday term."""
    dense = training_days(daily, keys, train_end, holidays, start)
    return fit(dense, keys, train_end, holidays is not None)


def fit_expanding(dense: DataFrame, keys: Sequence[str], origins: Sequence[date],
                  with_holiday: bool) -> DataFrame:
    """Refit every key at each forecast origin on its days before that origin.

    Returns one model per (keys, origin) with ``train_end = origin - 1``. Rows
    are tagged with the period between consecutive origins, statistics are
    aggregated per period and summed cumulatively over periods, so the cost is
    one pass over the rows whatever the number of origins. A weekday that a
    short period lacks keeps its sums of the periods before.
    """
    keys = list(keys)
    cuts = sorted(set(origins))
    period = sum((F.col("day") >= F.lit(cut)).cast("int") for cut in cuts)
    tagged = dense.where(F.col("day") < F.lit(cuts[-1])).withColumn("period", period)
    stats = weekday_stats(tagged, keys + ["period"])
    by_period = Window.partitionBy(*keys, "w").orderBy("period")
    w = by_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = stats.select(
        *keys, "w", F.col("period").alias("_from"),
        (F.lead("period", 1, len(cuts)).over(by_period) - 1).alias("_until"),
        *[F.sum(c).over(w).alias(c) for c in _STATS],
        F.min("train_start").over(w).alias("train_start"))
    cum = cum.withColumn("period", F.explode(F.sequence("_from", "_until"))).drop("_from", "_until")
    cum = cum.withColumn("origin", F.element_at(F.array(*[F.lit(c) for c in cuts]), F.col("period") + 1))
    return solve(cum.drop("period"), keys + ["origin"], F.date_sub("origin", 1), with_holiday)


# ------------------------------------------------------------------ prediction

def _predict_columns(level: float, h: Column) -> list[Column]:
    z = z_value(level)
    day = F.col("day")
    w = F.weekday(day)
    t = F.datediff(day, "train_start").cast("double")
    hh = h.cast("double")
    dt = t - F.get("wk_t", w)
    dh = hh - F.get("wk_h", w)
    has_t, has_h = F.col("has_trend"), F.col("has_holiday")
    lev = (F.lit(1.0) / F.get("wk_n", w)
           + F.when(has_h, (F.col("chh") * dt * dt - 2 * F.col("cth") * dt * dh
                            + F.col("ctt") * dh * dh) / F.col("det"))
              .when(has_t, dt * dt / F.col("ctt"))
              .otherwise(F.lit(0.0)))
    forecast = (F.get("weekday_levels", w) + F.col("trend") * t
                + F.coalesce(F.col("holiday"), F.lit(0.0)) * F.when(has_h, hh).otherwise(F.lit(0.0)))
    se = F.col("sigma") * F.sqrt(F.lit(1.0) + lev)
    return [forecast.alias("forecast"), (z * se).alias("_half")]


def _with_bounds(df: DataFrame) -> DataFrame:
    f, half = F.col("forecast"), F.col("_half")
    return (df.withColumn("lower_bound", F.when(f.isNotNull(), f - half))
              .withColumn("upper_bound", F.when(f.isNotNull(), f + half))
              .drop("_half"))


def predict(model: DataFrame, rows: DataFrame, keys: Sequence[str], level: float = 0.95,
            h_col: str | None = None) -> DataFrame:
    """Forecast and interval at each row (``keys, day`` and optionally ``h_col``).

    Rows of an unknown key get NULL forecast and bounds. The join is on the
    series keys only; Spark broadcasts the parameter side when its measured
    size is small and shuffles otherwise."""
    keys = list(keys)
    params = model.select(*keys, "train_start", "weekday_levels", "trend", "holiday", "sigma",
                          "wk_n", "wk_t", "wk_h", "ctt", "chh", "cth", "det",
                          "has_trend", "has_holiday")
    joined = rows.join(params, keys, "left")
    h = F.col(h_col) if h_col else F.lit(0)
    out = joined.select(*rows.columns, *_predict_columns(level, h))
    return _with_bounds(out)


def forecast_horizon(model: DataFrame, keys: Sequence[str], periods: int = 30,
                     level: float = 0.95, holidays: Sequence[date] | None = None) -> DataFrame:
    """``periods`` daily forecasts after each key's ``train_end``:
    ``keys, ts, forecast, lower_bound, upper_bound``. Rows are generated from the
    parameter rows themselves, so no join is needed."""
    keys = list(keys)
    rows = model.select("*", F.explode(F.sequence(F.date_add("train_end", 1),
                                                  F.date_add("train_end", periods))).alias("day"))
    h = holiday_flag("day", holidays or ())
    out = _with_bounds(rows.select(*keys, "day", *_predict_columns(level, h)))
    return out.select(*keys, midnight_of("day").alias("ts"), "forecast", "lower_bound", "upper_bound")


def horizon_totals(model: DataFrame, keys: Sequence[str], periods: int = 30,
                   level: float = 0.9, holidays: Sequence[date] | None = None) -> DataFrame:
    """The sum of the ``periods`` daily forecasts after each key's ``train_end`` with its
    interval: ``keys, forecast_total, lower_bound, upper_bound``.

    All days share one fit, so their errors are correlated. With m forecasts and u the sum
    of their feature vectors, the standard error is sigma * sqrt(m + u' (X'X)^-1 u). Days
    without a forecast are left out; without any, the total is NULL."""
    keys = list(keys)
    day, flag = F.col("day"), holiday_flag("day", holidays or ())
    forecast, _ = _predict_columns(level, flag)
    w = F.weekday(day)
    shared = ["sigma", "ctt", "chh", "cth", "det", "has_trend", "has_holiday"]
    days = (model.select("*", F.explode(F.sequence(F.date_add("train_end", 1),
                                                   F.date_add("train_end", periods))).alias("day"))
            .select(*keys, *shared, w.alias("w"), F.get("wk_n", w).alias("n"), forecast,
                    (F.datediff("day", "train_start") - F.get("wk_t", w)).alias("dt"),
                    (flag - F.get("wk_h", w)).alias("dh")))
    by_weekday = days.groupBy(*keys, "w").agg(
        *[F.first(c).alias(c) for c in ["n", *shared]], F.count("forecast").alias("m"),
        F.sum("forecast").alias("forecast"), F.sum("dt").alias("dt"), F.sum("dh").alias("dh"))
    total = by_weekday.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in shared], F.sum("m").alias("m"), F.sum("forecast").alias("forecast_total"),
        F.sum(F.col("m") * F.col("m") / F.col("n")).alias("levels"), F.sum("dt").alias("dt"), F.sum("dh").alias("dh"))
    dt, dh = F.col("dt"), F.col("dh")
    slopes = (F.when(F.col("has_holiday"), (F.col("chh") * dt * dt - 2 * F.col("cth") * dt * dh
                                            + F.col("ctt") * dh * dh) / F.col("det"))
               .when(F.col("has_trend"), dt * dt / F.col("ctt")).otherwise(F.lit(0.0)))
    half = z_value(level) * F.col("sigma") * F.sqrt(F.col("m") + F.col("levels") + slopes)
    return total.select(*keys, "forecast_total", (F.col("forecast_total") - half).alias("lower_bound"),
                        (F.col("forecast_total") + half).alias("upper_bound"))


def score_anomalies(model: DataFrame, rows: DataFrame, keys: Sequence[str], level: float = 0.95,
                    y_col: str = "y", h_col: str | None = None) -> DataFrame:
    """Predict at observed rows and flag those outside the interval.

    ``is_anomaly`` is true strictly outside the bounds, NULL without bounds;
    ``z_score = (y - forecast) / se`` with ``se`` recovered from the bound."""
    z = z_value(level)
    p = predict(model, rows, keys, level, h_col)
    y, f, up, lo = F.col(y_col).cast("double"), F.col("forecast"), F.col("upper_bound"), F.col("lower_bound")
    se = (up - f) / F.lit(z)
    return p.select(
        "*",
        F.when(lo.isNull() | up.isNull(), F.lit(None).cast("boolean"))
         .otherwise((y < lo) | (y > up)).alias("is_anomaly"),
        F.when(se.isNotNull() & (se != 0), (y - f) / se).alias("z_score"))


# ------------------------------------------------------------------ diagnostics

def importance(model: DataFrame, keys: Sequence[str], with_holiday: bool) -> DataFrame:
    """Share of fitted variation per component over the training rows.

    Population variance of level[weekday], trend * t and holiday * h, each
    divided by their sum (all 0 when the sum is 0), ranked by score (rounded to
    6 places) descending, then by name. Computed from the stored statistics."""
    keys = list(keys)
    n = F.col("n_rows").cast("double")
    counts = [F.coalesce(F.get("wk_n", k).cast("double"), F.lit(0.0)) for k in range(WEEKDAYS)]
    levels = [F.coalesce(F.get("weekday_levels", k), F.lit(0.0)) for k in range(WEEKDAYS)]
    # Staged selects keep each generated expression small.
    m = model.select(*keys, "n_rows", "trend", "holiday", "sum_t", "sum_tt", "sum_h", "sum_hh",
                     "wk_n", "weekday_levels",
                     (sum(c * v for c, v in zip(counts, levels)) / n).alias("_mean_level"))
    dev = [v - F.col("_mean_level") for v in levels]
    var_w = sum(c * d * d for c, d in zip(counts, dev)) / n
    var_t = F.col("trend") * F.col("trend") * (F.col("sum_tt") - F.col("sum_t") * F.col("sum_t") / n) / n
    c = F.coalesce(F.col("holiday"), F.lit(0.0))
    var_h = c * c * (F.col("sum_hh") - F.col("sum_h") * F.col("sum_h") / n) / n
    names = ["weekday", "trend"] + (["is_holiday"] if with_holiday else [])
    exprs = [var_w, var_t] + ([var_h] if with_holiday else [])
    v = m.select(*keys, *[F.greatest(e, F.lit(0.0)).alias(f"_v{i}") for i, e in enumerate(exprs)])
    v = v.withColumn("_total", sum(F.col(f"_v{i}") for i in range(len(names))))
    long = v.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 F.when(F.col("_total") > 0, F.col(f"_v{i}") / F.col("_total"))
                  .otherwise(F.lit(0.0)).alias("score"))
        for i, name in enumerate(names)])).alias("c")).select(*keys, "c.feature", "c.score")
    w = Window.partitionBy(*keys).orderBy(F.desc(F.round("score", 6)), "feature")
    return long.select(*keys, F.row_number().over(w).alias("rank"), "feature", "score")


METRICS = ("MAE", "RMSE", "MAPE", "SMAPE", "COVERAGE")


def accuracy(scored: DataFrame, keys: Sequence[str], y_col: str = "y") -> DataFrame:
    """Pooled accuracy per key over rows with a forecast: MAE, RMSE, MAPE (y > 0),
    SMAPE (skipping 0/0) and interval coverage (rows with bounds). Long format."""
    keys = list(keys)
    y, f = F.col(y_col).cast("double"), F.col("forecast")
    lo, up = F.col("lower_bound"), F.col("upper_bound")
    err = F.abs(y - f)
    denom = F.abs(y) + F.abs(f)
    # A NULL forecast makes every term NULL, and averages skip NULLs.
    agg = scored.groupBy(*keys).agg(
        F.avg(err).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.avg(F.when(y > 0, err / y)).alias("MAPE"),
        F.avg(F.when(denom > 0, 2 * err / denom)).alias("SMAPE"),
        F.avg(F.when(lo.isNotNull() & up.isNotNull(),
                     F.when((lo <= y) & (y <= up), 1.0).otherwise(0.0))).alias("COVERAGE"))
    return agg.unpivot(keys, list(METRICS), "metric", "value")


def backtest(dense: DataFrame, keys: Sequence[str], train_end: date, with_holiday: bool,
             folds: int = 3, horizon: int = 30, level: float = 0.95) -> DataFrame:
    """Rolling-origin backtest: the last ``folds * horizon`` training days form
    back-to-back folds, each predicted by a refit on the days before it.
    Returns the scored fold rows: ``keys, origin, day, y, forecast, bounds``."""
    keys = list(keys)
    first = train_end - timedelta(days=folds * horizon - 1)
    origins = [first + timedelta(days=horizon * k) for k in range(folds)]
    models = fit_expanding(dense, keys, origins, with_holiday)
    cuts = F.array(*[F.lit(o) for o in origins])
    fold_rows = (dense.where(F.col("day").between(F.lit(first), F.lit(train_end)))
                      .withColumn("origin", F.element_at(
                          cuts, F.least(F.floor(F.datediff("day", F.lit(first)) / horizon).cast("int"),
                                        F.lit(folds - 1)) + 1)))
    return predict(models, fold_rows.select(*keys, "origin", "day", "y", "h"),
                   keys + ["origin"], level, "h" if with_holiday else None)
