"""Reference SQL for the ticket jobs, written for DuckDB over the input tables
registered as views under their names (ticket_export, forecast_log,
work_calendar).

It states what each job returns in plain relational terms and is used by the
tests to check the Spark jobs. The forecaster is written here the direct way:
gap-filled training rows, weekday means, two-pass centred cross-products, and
every refit of a backtest or replay as its own slice of rows. It shares no
code with the Spark implementation.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

from volumecast.functions.calendar import month_starts
from volumecast.plans.settings import DEFAULTS

S = DEFAULTS
Q1, Q2 = S.named_queues
OTHER = S.other_queue


def _d(x: date) -> str:
    return f"DATE '{x.isoformat()}'"


def _z(level: float) -> float:
    return NormalDist().inv_cdf((1 + level) / 2)


HOLIDAY_LIST = ", ".join(_d(h) for h in S.holidays)
BUCKET = f"CASE WHEN ticket_group IN ('{Q1}', '{Q2}') THEN ticket_group ELSE '{OTHER}' END"
DAY = "CAST(created_time AS DATE)"

DAILY = f"SELECT {DAY} AS day, COUNT(ticket_id) AS y FROM ticket_export GROUP BY 1"
QUEUE_DAILY = f"SELECT {BUCKET} AS series, {DAY} AS day, COUNT(ticket_id) AS y FROM ticket_export GROUP BY 1, 2"
GROUP_DAILY = f"SELECT ticket_group, {DAY} AS day, COUNT(ticket_id) AS y FROM ticket_export GROUP BY 1, 2"
SINGLE_DAILY = f"SELECT '{S.single_series}' AS series, day, y FROM ({DAILY})"


def _flag(col: str) -> str:
    return f"CASE WHEN {col} IN ({HOLIDAY_LIST}) THEN 1 ELSE 0 END"


def model_ctes(obs: str, keys: list[str], with_h: bool) -> str:
    """CTEs ``m_rows``, ``m_wk`` and ``m_fit`` for training rows ``obs`` holding
    ``keys..., day, y, train_end`` (one train_end per key)."""
    k = ", ".join(keys)
    on = " AND ".join(f"r.{c} = w.{c}" for c in keys)
    h = _flag("g.day") if with_h else "0"
    return f"""
m_obs AS ({obs}),
m_first AS (SELECT {k}, MIN(day) AS train_start, MAX(train_end) AS train_end FROM m_obs GROUP BY {k}),
m_grid AS (
  SELECT {", ".join("f." + c for c in keys)}, f.train_start, f.train_end, CAST(gs.d AS DATE) AS day
  FROM m_first f, LATERAL generate_series(f.train_start, f.train_end, INTERVAL 1 DAY) AS gs(d)),
m_rows AS (
  SELECT {", ".join("g." + c for c in keys)}, g.day, g.train_start, g.train_end,
         CAST(COALESCE(o.y, 0) AS DOUBLE) AS y,
         CAST(date_diff('day', g.train_start, g.day) AS DOUBLE) AS t,
         CAST({h} AS DOUBLE) AS h,
         isodow(g.day) - 1 AS w
  FROM m_grid g LEFT JOIN m_obs o ON {" AND ".join(f"o.{c} = g.{c}" for c in keys)} AND o.day = g.day),
m_wk AS (SELECT {k}, w, COUNT(*) AS n, AVG(t) AS mt, AVG(h) AS mh, AVG(y) AS my FROM m_rows GROUP BY {k}, w),
m_cen AS (
  SELECT {", ".join("r." + c for c in keys)}, MIN(r.train_start) AS train_start, MAX(r.train_end) AS train_end,
         COUNT(*) AS n_rows, COUNT(DISTINCT r.w) AS k,
         SUM((r.t - w.mt) * (r.t - w.mt)) AS ctt, SUM((r.h - w.mh) * (r.h - w.mh)) AS chh,
         SUM((r.t - w.mt) * (r.h - w.mh)) AS cth, SUM((r.t - w.mt) * (r.y - w.my)) AS cty,
         SUM((r.h - w.mh) * (r.y - w.my)) AS chy, SUM((r.y - w.my) * (r.y - w.my)) AS cyy
  FROM m_rows r JOIN m_wk w ON {on} AND r.w = w.w GROUP BY {", ".join("r." + c for c in keys)}),
m_flags AS (
  SELECT *, ctt * chh - cth * cth AS det, ctt > 1e-9 AS has_t,
         {"TRUE" if with_h else "FALSE"} AND ctt > 1e-9 AND chh > 1e-9
           AND ctt * chh - cth * cth > 1e-9 * ctt * chh AS has_h
  FROM m_cen),
m_coef AS (
  SELECT *, CASE WHEN has_h THEN (cty * chh - chy * cth) / det WHEN has_t THEN cty / ctt ELSE 0 END AS b,
            CASE WHEN has_h THEN (chy * ctt - cty * cth) / det ELSE 0 END AS c
  FROM m_flags),
m_fit AS (
  SELECT *, CASE WHEN n_rows - k - CAST(has_t AS INT) - CAST(has_h AS INT) > 0
                 THEN sqrt(GREATEST(cyy - b * cty - c * chy, 0)
                           / (n_rows - k - CAST(has_t AS INT) - CAST(has_h AS INT))) END AS sigma
  FROM m_coef)"""


def model_output(keys: list[str], with_h: bool, prefix_keys: bool = True) -> str:
    """SELECT of the public model columns from the model CTEs."""
    k = ", ".join(f"f.{c}" for c in keys)
    levels = ", ".join(
        f"MAX(CASE WHEN w.w = {i} THEN w.my - f.b * w.mt - f.c * w.mh END)" for i in range(7))
    on = " AND ".join(f"w.{c} = f.{c}" for c in keys)
    head = f"{k}, " if prefix_keys else ""
    return f"""
SELECT {head}CAST(f.n_rows AS BIGINT) AS n_rows, f.train_start, f.train_end,
       list_value({levels}) AS weekday_levels, f.b AS trend,
       {"f.c" if with_h else "CAST(NULL AS DOUBLE)"} AS holiday, f.sigma
FROM m_fit f JOIN m_wk w ON {on}
GROUP BY {k}, f.n_rows, f.train_start, f.train_end, f.b, f.c, f.sigma"""


def predict_select(rows: str, keys: list[str], level: float, h_expr: str = "0") -> str:
    """SELECT of ``rows`` (``keys..., day`` plus what ``h_expr`` reads) with forecast,
    se and bounds; unknown keys or weekdays give NULL."""
    z = _z(level)
    on_f = " AND ".join(f"f.{c} = p.{c}" for c in keys)
    on_w = " AND ".join(f"w.{c} = p.{c}" for c in keys)
    return f"""
SELECT p.*, fc.forecast, fc.forecast - {z!r} * fc.se AS lower_bound, fc.forecast + {z!r} * fc.se AS upper_bound,
       fc.se
FROM ({rows}) p
LEFT JOIN LATERAL (
  SELECT w.my - f.b * w.mt - f.c * w.mh + f.b * q.t + (CASE WHEN f.has_h THEN f.c * q.h ELSE 0 END) AS forecast,
         f.sigma * sqrt(1 + 1.0 / w.n +
           CASE WHEN f.has_h THEN (f.chh * (q.t - w.mt) * (q.t - w.mt)
                                   - 2 * f.cth * (q.t - w.mt) * (q.h - w.mh)
                                   + f.ctt * (q.h - w.mh) * (q.h - w.mh)) / f.det
                WHEN f.has_t THEN (q.t - w.mt) * (q.t - w.mt) / f.ctt ELSE 0 END) AS se
  FROM m_fit f JOIN m_wk w ON {on_w} AND w.w = isodow(p.day) - 1,
       LATERAL (SELECT CAST(date_diff('day', f.train_start, p.day) AS DOUBLE) AS t,
                       CAST({h_expr} AS DOUBLE) AS h) q
  WHERE {on_f}) fc ON TRUE"""


def score_select(rows: str, keys: list[str], level: float, h_expr: str) -> str:
    z = _z(level)
    return f"""
SELECT series, CAST(day AS TIMESTAMP) AS ts, CAST(y AS DOUBLE) AS y, forecast, lower_bound, upper_bound,
       CASE WHEN lower_bound IS NULL OR upper_bound IS NULL THEN NULL
            ELSE y < lower_bound OR y > upper_bound END AS is_anomaly,
       CASE WHEN (upper_bound - forecast) / {z!r} <> 0
            THEN (y - forecast) / ((upper_bound - forecast) / {z!r}) END AS z_score
FROM ({predict_select(rows, keys, level, h_expr)})"""


def _horizon_rows(keys: list[str], periods: int) -> str:
    k = ", ".join(f"f.{c}" for c in keys)
    return f"""SELECT {k}, CAST(gs.d AS DATE) AS day FROM m_fit f,
        LATERAL generate_series(f.train_end + INTERVAL 1 DAY, f.train_end + INTERVAL {periods} DAY,
                                INTERVAL 1 DAY) AS gs(d)"""


def _fit_query(obs: str, with_h: bool, keys=("series",), public_keys: bool = True) -> str:
    keys = list(keys)
    return "WITH " + model_ctes(obs, keys, with_h) + model_output(keys, with_h, public_keys)


def _obs(daily: str, start: date | None, end: date) -> str:
    lo = f" AND day >= {_d(start)}" if start else ""
    return (f"SELECT series, day, y, {_d(end)} AS train_end FROM ({daily}) "
            f"WHERE day IS NOT NULL AND day <= {_d(end)}{lo}")


SIMPLE_OBS = _obs(SINGLE_DAILY, S.train_start, S.train_end)
HOLIDAY_OBS = _obs(SINGLE_DAILY, S.train_start, S.cal_train_end)
QUEUE_HOL_OBS = _obs(QUEUE_DAILY, S.train_start, S.cal_train_end)
QUEUE_ALL_OBS = _obs(QUEUE_DAILY, None, S.as_of)
GROUP_ALL_OBS = _obs(f"SELECT ticket_group AS series, day, y FROM ({GROUP_DAILY}) WHERE ticket_group IS NOT NULL",
                     None, S.as_of)
GROUP_HOL_OBS = _obs(f"SELECT ticket_group AS series, day, y FROM ({GROUP_DAILY}) WHERE ticket_group IS NOT NULL",
                     S.train_start, S.cal_train_end)


def _horizon_query(obs: str, with_h: bool, level: float, with_series: bool = True) -> str:
    keys = ["series"]
    pred = predict_select(_horizon_rows(keys, S.horizon), keys, level)
    head = "series, " if with_series else ""
    return ("WITH " + model_ctes(obs, keys, with_h)
            + f" SELECT {head}CAST(day AS TIMESTAMP) AS ts, forecast, lower_bound, upper_bound FROM ({pred})")


def _frame_pred_query(obs: str, frame_rows: str, with_series: bool) -> str:
    keys = ["series"]
    pred = predict_select(frame_rows, keys, S.score_level, _flag("p.day"))
    head = "series, " if with_series else ""
    return ("WITH " + model_ctes(obs, keys, True)
            + f" SELECT {head}CAST(day AS TIMESTAMP) AS ts, forecast, lower_bound, upper_bound FROM ({pred})")


CAL_FORECASTING_ROWS = (f"SELECT series, day FROM ({SINGLE_DAILY}) "
                        f"WHERE day BETWEEN {_d(S.test_start)} AND {_d(S.test_end)}")
GRP_FORECASTING_ROWS = (f"SELECT series, day FROM ({QUEUE_DAILY}) "
                        f"WHERE day BETWEEN {_d(S.test_start)} AND {_d(S.grp_test_end)}")
GRP_TESTING_ROWS = (f"SELECT series, day, y FROM ({QUEUE_DAILY}) "
                    f"WHERE day BETWEEN {_d(S.test_start)} AND {_d(S.grp_test_end)}")

QUEUE_ANOMALY_SCORES = ("WITH " + model_ctes(QUEUE_HOL_OBS, ["series"], True)
                        + score_select(GRP_TESTING_ROWS, ["series"], S.score_level, _flag("p.day")))


# ------------------------------------------------------------------ backtests

def _backtest_cte(daily: str, start: date | None, end: date, with_h: bool) -> str:
    """``WITH ... bt AS (...)``: brute force, one training slice per fold, predicted
    over every fold day."""
    folds = [end - timedelta(days=S.horizon * S.backtest_folds - 1) + timedelta(days=S.horizon * i)
             for i in range(S.backtest_folds)]
    origins = " UNION ALL ".join(f"SELECT {_d(o)} AS origin" for o in folds)
    lo = f" AND d.day >= {_d(start)}" if start else ""
    obs = (f"SELECT d.series, o.origin, d.day, d.y, CAST(o.origin - INTERVAL 1 DAY AS DATE) AS train_end "
           f"FROM ({daily}) d, ({origins}) o WHERE d.day IS NOT NULL AND d.day < o.origin{lo}")
    keys = ["series", "origin"]
    # Fold days: every day of each fold for series with a full training grid to `end`.
    full = (f"SELECT f.series, gs.d::DATE AS day FROM (SELECT series, MIN(day) AS s FROM ({daily}) "
            f"WHERE day IS NOT NULL AND day <= {_d(end)}{' AND day >= ' + _d(start) if start else ''} GROUP BY 1) f, "
            f"LATERAL generate_series(GREATEST(f.s, {_d(folds[0])}), {_d(end)}, INTERVAL 1 DAY) gs(d)")
    fold_rows = (f"SELECT fr.series, o.origin, fr.day, COALESCE(d.y, 0) AS y FROM ({full}) fr "
                 f"JOIN ({origins}) o ON fr.day >= o.origin AND fr.day < o.origin + INTERVAL {S.horizon} DAY "
                 f"LEFT JOIN ({daily}) d ON d.series = fr.series AND d.day = fr.day")
    pred = predict_select(fold_rows, keys, S.score_level, _flag("p.day") if with_h else "0")
    return "WITH " + model_ctes(obs, keys, with_h) + f""",
bt AS ({pred})"""


def _backtest_metrics(daily: str, start: date | None, end: date, with_h: bool, keys_out: str) -> str:
    return _backtest_cte(daily, start, end, with_h) + f""",
agg AS (
  SELECT series,
         AVG(abs(y - forecast)) AS MAE,
         sqrt(AVG((y - forecast) * (y - forecast))) AS RMSE,
         AVG(CASE WHEN y > 0 THEN abs(y - forecast) / y END) AS MAPE,
         AVG(CASE WHEN forecast IS NOT NULL AND abs(y) + abs(forecast) > 0
                  THEN 2 * abs(y - forecast) / (abs(y) + abs(forecast)) END) AS SMAPE,
         AVG(CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                  THEN CASE WHEN lower_bound <= y AND y <= upper_bound THEN 1.0 ELSE 0.0 END END) AS COVERAGE
  FROM bt GROUP BY series)
SELECT {keys_out}, metric, value FROM agg
UNPIVOT (value FOR metric IN (MAE, RMSE, MAPE, SMAPE, COVERAGE))"""


QUEUE_METRICS = _backtest_metrics(QUEUE_DAILY, S.train_start, S.cal_train_end, True, "series")
QUEUE_METRICS_NO_H = _backtest_metrics(QUEUE_DAILY, S.train_start, S.cal_train_end, False, "series")


def _importance_sql(obs: str, with_h: bool) -> str:
    keys = ["series"]
    parts = [("weekday", "w.my - f.b * w.mt - f.c * w.mh"), ("trend", "f.b * r.t")]
    if with_h:
        parts.append(("is_holiday", "f.c * r.h"))
    cols = ", ".join(f"GREATEST(var_pop({e}), 0) AS v_{n}" for n, e in parts)
    total = " + ".join(f"v_{n}" for n, _ in parts)
    rows = " UNION ALL ".join(
        f"SELECT series, '{n}' AS feature, CASE WHEN {total} > 0 THEN v_{n} / ({total}) ELSE 0.0 END AS score FROM v"
        for n, _ in parts)
    return ("WITH " + model_ctes(obs, keys, with_h) + f""",
v AS (
  SELECT r.series, {cols}
  FROM m_rows r JOIN m_fit f ON f.series = r.series JOIN m_wk w ON w.series = r.series AND w.w = r.w
  GROUP BY r.series),
s AS ({rows})
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY round(score, 6) DESC, feature) AS INT) AS rank,
       feature, score FROM s""")


QUEUE_IMPORTANCE = _importance_sql(QUEUE_HOL_OBS, True)


# ------------------------------------------------------------------ replays

def _expanding_obs(daily: str, origins: list[date]) -> str:
    o = " UNION ALL ".join(f"SELECT {_d(x)} AS origin" for x in origins)
    return (f"SELECT d.series, o.origin, d.day, d.y, CAST(o.origin - INTERVAL 1 DAY AS DATE) AS train_end "
            f"FROM ({daily}) d, ({o}) o WHERE d.day IS NOT NULL AND d.day < o.origin")


_REPLAY_MONTHS = month_starts(S.replay_first_month, S.as_of)
MONTHLY_ANOMALY_REPLAY = ("WITH " + model_ctes(_expanding_obs(QUEUE_DAILY, _REPLAY_MONTHS), ["series", "origin"], True)
                          + score_select(f"SELECT series, day, y, date_trunc('month', day)::DATE AS origin "
                                         f"FROM ({QUEUE_DAILY}) WHERE day BETWEEN {_d(_REPLAY_MONTHS[0])} AND {_d(S.as_of)}",
                                         ["series", "origin"], S.score_level, _flag("p.day")))

_RUNS = month_starts(S.backfill_first_run, S.as_of)
MONTHLY_BACKFILL_REPLAY = ("WITH " + model_ctes(_expanding_obs(QUEUE_DAILY, _RUNS), ["series", "origin"], False)
                           + f""",
p AS ({predict_select(_horizon_rows(["series", "origin"], S.horizon), ["series", "origin"], S.horizon_level)})
SELECT p.origin AS run_day, p.series, SUM(p.forecast) AS forecast_total,
       CAST(COALESCE(SUM(d.y), 0) AS BIGINT) AS actual_total
FROM p LEFT JOIN ({QUEUE_DAILY}) d ON d.series = p.series AND d.day = p.day
GROUP BY 1, 2""")


def _timeline(train: str, test: str, preds: dict[str, str]) -> str:
    """Chart rows: training after the cut, test days of the window with forecasts."""
    nulls = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in preds)
    joins = " ".join(f"LEFT JOIN ({q}) {n}_p ON {n}_p.ts = t.ts" for n, q in preds.items())
    cols = ", ".join(f"{n}_p.forecast AS {n}" for n in preds)
    return f"""
SELECT DISTINCT * FROM (
  SELECT ts, CAST(y AS BIGINT) AS training, CAST(NULL AS BIGINT) AS testing, {nulls}
  FROM ({train}) WHERE ts > CAST({_d(S.timeline_after)} AS TIMESTAMP)
  UNION ALL
  SELECT t.ts, CAST(NULL AS BIGINT), CAST(t.y AS BIGINT), {cols}
  FROM ({test}) t {joins}
  WHERE CAST(t.ts AS DATE) BETWEEN {_d(S.timeline_start)} AND {_d(S.timeline_end)})
ORDER BY ts"""


def _single_frame(start: date, end: date) -> str:
    return f"SELECT CAST(day AS TIMESTAMP) AS ts, y FROM ({DAILY}) WHERE day BETWEEN {_d(start)} AND {_d(end)}"


def _queue_frame(start: date, end: date, series: str) -> str:
    return (f"SELECT CAST(day AS TIMESTAMP) AS ts, y FROM ({QUEUE_DAILY}) "
            f"WHERE series = '{series}' AND day BETWEEN {_d(start)} AND {_d(end)}")


SIMPLE_HORIZON = _horizon_query(SIMPLE_OBS, False, S.horizon_level, with_series=False)
TOTAL_ALL_OBS = _obs(SINGLE_DAILY, None, S.as_of)
HOLIDAY_ON_FRAME = _frame_pred_query(HOLIDAY_OBS, CAL_FORECASTING_ROWS, with_series=False)
QUEUE_ON_FRAME = _frame_pred_query(QUEUE_HOL_OBS, GRP_FORECASTING_ROWS, with_series=True)
QUEUE_HORIZON = _horizon_query(QUEUE_ALL_OBS, False, S.horizon_level)


def _fit_summary(name: str, kind: str, obs: str) -> str:
    return (f"SELECT '{name}' AS name, '{kind}' AS kind, COUNT(*) AS n_series, SUM(n_rows) AS n_rows, "
            f"MIN(train_start) AS train_start, MAX(train_end) AS train_end FROM "
            f"(WITH {model_ctes(obs, ['series'], False)} SELECT * FROM m_fit)")


def _frames_long() -> str:
    f = []

    def single(name, start, end, y, flag):
        f.append(f"SELECT '{name}' AS frame, CAST(NULL AS VARCHAR) AS series, CAST(day AS TIMESTAMP) AS ts, "
                 f"{'CAST(y AS BIGINT)' if y else 'CAST(NULL AS BIGINT)'} AS y, "
                 f"{_flag('day') if flag else 'CAST(NULL AS INT)'} AS is_holiday "
                 f"FROM ({DAILY}) WHERE day IS NOT NULL{' AND day >= ' + _d(start) if start else ''} AND day <= {_d(end)}")

    def queue(name, start, end, y, flag):
        f.append(f"SELECT '{name}', series, CAST(day AS TIMESTAMP), "
                 f"{'CAST(y AS BIGINT)' if y else 'CAST(NULL AS BIGINT)'}, "
                 f"{_flag('day') if flag else 'CAST(NULL AS INT)'} "
                 f"FROM ({QUEUE_DAILY}) WHERE day IS NOT NULL{' AND day >= ' + _d(start) if start else ''} AND day <= {_d(end)}")

    single("working_mode", S.working_start, S.working_end, True, False)
    single("training", S.train_start, S.train_end, True, False)
    single("testing", S.test_start, S.test_end, True, False)
    single("cal_training", S.train_start, S.cal_train_end, True, True)
    single("cal_testing", S.test_start, S.test_end, True, True)
    single("cal_forecasting", S.test_start, S.test_end, False, True)
    queue("cal_grp_training", S.train_start, S.cal_train_end, True, True)
    queue("cal_grp_testing", S.test_start, S.grp_test_end, True, True)
    queue("cal_grp_forecasting", S.test_start, S.grp_test_end, False, True)
    queue("grp_training", None, S.as_of, True, False)
    return " UNION ALL ".join(f)


# ------------------------------------------------------------------ phases, history, method choice

WORKING_PHASES = f"""
WITH q AS ({QUEUE_DAILY}),
b AS (SELECT MIN({DAY}) AS lo, MAX({DAY}) AS hi FROM ticket_export),
wk AS (SELECT CAST(g.d AS DATE) AS monday, row_number() OVER (ORDER BY g.d) AS k
       FROM b, LATERAL generate_series(CAST(lo AS TIMESTAMP), hi - INTERVAL 6 DAY, INTERVAL 1 DAY) AS g(d) WHERE isodow(g.d) = 1),
s AS (SELECT DISTINCT series FROM q UNION ALL SELECT 'All'),
t AS (SELECT s.series, wk.k, wk.monday, COALESCE(SUM(q.y), 0) AS total
      FROM s CROSS JOIN wk LEFT JOIN q ON (q.series = s.series OR s.series = 'All') AND q.day BETWEEN wk.monday AND wk.monday + 6
      GROUP BY ALL),
p AS (SELECT a.series, a.k AS first_k, b.k AS last_k, var_pop(t.total) * COUNT(*) AS cost
      FROM t a JOIN t b ON b.series = a.series AND b.k >= a.k + 12 JOIN t ON t.series = a.series AND t.k BETWEEN a.k AND b.k
      GROUP BY ALL),
c AS (SELECT x.series, y.first_k AS k2, z.first_k AS k3, x.cost + y.cost + z.cost AS cost
      FROM p x JOIN p y ON y.series = x.series AND y.first_k = x.last_k + 1 JOIN p z ON z.series = x.series AND z.first_k = y.last_k + 1
      WHERE x.first_k = 1 AND z.last_k = (SELECT MAX(k) FROM wk)),
w AS (SELECT c.* FROM c JOIN (SELECT series, MIN(cost) AS least FROM c GROUP BY 1) USING (series) WHERE cost <= least + 1e-6
      QUALIFY row_number() OVER (PARTITION BY series ORDER BY k2, k3) = 1)
SELECT t.series, CAST(1 + (t.k >= w.k2)::INT + (t.k >= w.k3)::INT AS INT) AS phase, MIN(t.monday) AS first_day,
       CAST(MAX(t.monday) + 6 AS DATE) AS last_day, COUNT(*) AS weeks, AVG(t.total) AS weekly_mean
FROM t JOIN w USING (series) GROUP BY 1, 2"""

TICKET_VERSIONS = """
WITH one AS (
  SELECT ticket_id, loaded_at, status, priority, ticket_group, agent FROM ticket_export WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, loaded_at ORDER BY last_update_time DESC NULLS LAST, status DESC NULLS LAST,
                             priority DESC NULLS LAST, ticket_group DESC NULLS LAST, agent DESC NULLS LAST) = 1),
v AS (
  SELECT * FROM one WINDOW t AS (PARTITION BY ticket_id ORDER BY loaded_at)
  QUALIFY row_number() OVER t = 1 OR status IS DISTINCT FROM lag(status) OVER t OR priority IS DISTINCT FROM lag(priority) OVER t
       OR ticket_group IS DISTINCT FROM lag(ticket_group) OVER t OR agent IS DISTINCT FROM lag(agent) OVER t)
SELECT ticket_id, status, priority, ticket_group, agent, loaded_at AS valid_from, lead(loaded_at) OVER t AS valid_to,
       lead(loaded_at) OVER t IS NULL AS is_current
FROM v WINDOW t AS (PARTITION BY ticket_id ORDER BY loaded_at)"""

_DIMENSIONS = ("ticket_group", "source", "type", "product", "category", "contact_id")
ANOMALY_DRIVERS = f"""
WITH flagged AS (SELECT series, CAST(ts AS DATE) AS day FROM ({QUEUE_ANOMALY_SCORES}) WHERE is_anomaly),
n AS ({" UNION ALL ".join(f"""
  SELECT f.series, f.day, '{d}' AS dimension, t.{d} AS value, COUNT(*) FILTER (t.day = f.day) AS y,
         COUNT(*) FILTER (t.day < f.day) / 8.0 AS usual
  FROM flagged f JOIN (SELECT *, {BUCKET} AS series, {DAY} AS day FROM ticket_export WHERE ticket_id IS NOT NULL) t
    ON t.series = f.series AND t.day BETWEEN f.day - 56 AND f.day AND date_diff('day', t.day, f.day) % 7 = 0
  GROUP BY ALL""" for d in _DIMENSIONS)})
SELECT series, day, dimension, CAST(row_number() OVER (PARTITION BY series, day, dimension
         ORDER BY abs(y - usual) DESC, value NULLS FIRST) AS INT) AS rank, value, y, CAST(usual AS DOUBLE) AS usual, CAST(y - usual AS DOUBLE) AS excess
FROM n QUALIFY rank <= 5"""

_GROUPS = f"SELECT ticket_group AS series, day, y FROM ({GROUP_DAILY}) WHERE ticket_group IS NOT NULL AND day <= {_d(S.as_of)}"
_AFTER = _d(S.as_of + timedelta(days=1))
BEST_METHODS = f"""
WITH d AS ({_GROUPS}), f AS (SELECT series, MIN(day) AS start FROM d GROUP BY 1),
r AS (SELECT series, origin, day, y, forecast AS linear FROM ({_backtest_cte(_GROUPS, None, S.as_of, False)} SELECT * FROM bt)
      UNION ALL
      SELECT series, {_AFTER}, CAST(ts AS DATE), NULL, forecast FROM ({_horizon_query(GROUP_ALL_OBS, False, S.horizon_level)})),
c AS (SELECT r.*, k, r.day - CAST(7 * (date_diff('day', r.origin, r.day) // 7 + k) AS INT) AS past FROM r, range(1, 9) AS g(k)),
b AS (SELECT c.series, c.origin, c.day, any_value(c.y) AS y, any_value(c.linear) AS linear,
             MAX(CASE WHEN k = 1 AND past >= start THEN COALESCE(d.y, 0) END) AS last_week,
             AVG(CASE WHEN past >= start THEN COALESCE(d.y, 0) END) AS eight_weeks
      FROM c JOIN f USING (series) LEFT JOIN d ON d.series = c.series AND d.day = c.past GROUP BY 1, 2, 3),
m AS ({" UNION ALL ".join(f"SELECT series, {i} AS place, '{m}' AS method, sqrt(AVG(({m} - y) * ({m} - y))) AS rmse "
                          f"FROM b WHERE origin < {_AFTER} GROUP BY 1 HAVING COUNT({m}) = {S.horizon * S.backtest_folds}"
                          for i, m in enumerate(("linear", "last_week", "eight_weeks")))}),
w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY series ORDER BY round(rmse, 6), place) = 1)
SELECT b.series, CAST(b.day AS TIMESTAMP) AS ts, COALESCE(w.method, 'linear') AS method, w.rmse,
       CASE w.method WHEN 'last_week' THEN last_week WHEN 'eight_weeks' THEN eight_weeks ELSE linear END AS forecast
FROM b LEFT JOIN w USING (series) WHERE b.origin = {_AFTER}"""

_LOGGED = (f"SELECT DISTINCT run_ts, series, CAST(ts AS DATE) AS day, CAST(run_ts AS DATE) AS origin, forecast AS logged, "
           f"lower_bound AS low, upper_bound AS high, ts FROM forecast_log WHERE model = '{S.production_model}' AND series IN ('{Q1}', '{Q2}', '{OTHER}')")
LOGGED_PARITY = ("WITH " + model_ctes(
    f"SELECT d.series, o.origin, d.day, d.y, CAST(o.origin - 1 AS DATE) AS train_end FROM ({QUEUE_DAILY}) d, "
    f"(SELECT DISTINCT origin FROM ({_LOGGED})) o WHERE d.day < o.origin", ["series", "origin"], False) + f""",
p AS ({predict_select(_LOGGED, ["series", "origin"], 0.95)}),
b AS (SELECT p.*, COALESCE(d.y, 0) AS y, p.logged IS NOT NULL AND p.forecast IS NOT NULL AS both_there, p.day <= {_d(S.as_of)} AS known
      FROM p LEFT JOIN ({QUEUE_DAILY}) d ON d.series = p.series AND d.day = p.day)
SELECT run_ts, series, COUNT(*) FILTER (both_there) AS n_days, SUM(logged) FILTER (both_there) AS logged_total,
       SUM(forecast) FILTER (both_there) AS replayed_total, AVG(abs(logged - forecast)) AS mean_abs_diff,
       AVG(CAST(low <= forecast AND forecast <= high AS INT)) FILTER (both_there AND low IS NOT NULL AND high IS NOT NULL) AS inside_bounds,
       AVG(abs(logged - y)) FILTER (both_there AND known) AS logged_mae, AVG(abs(forecast - y)) FILTER (both_there AND known) AS replayed_mae
FROM b GROUP BY 1, 2""")


_LOG_BUCKETS = f"('{Q1}', '{Q2}', '{OTHER}')"
_C = f"TIMESTAMP '{S.merge_cutoff:%Y-%m-%d %H:%M:%S}'"

_CAL_LEVELS = " UNION ALL ".join(f"SELECT {lv} AS level, {_z(lv)!r} AS z" for lv in (0.5, 0.8, 0.9, 0.95, 0.99))

EMERGING_WORDS = f"""
WITH t AS (SELECT ticket_id, CAST(date_trunc('month', created_time) AS DATE) AS month, subject
           FROM ticket_export WHERE ticket_id IS NOT NULL AND created_time IS NOT NULL),
w AS (SELECT DISTINCT month, ticket_id, lower(unnest(regexp_extract_all(subject, '[\\p{{L}}\\p{{M}}]+'))) AS word FROM t),
words AS (SELECT month, word, COUNT(*) AS n FROM w GROUP BY 1, 2),
months AS (SELECT month, COUNT(DISTINCT ticket_id) AS n FROM t GROUP BY 1),
c AS (SELECT m.month, v.word, v.n AS a, m.n AS total,
             COALESCE((SELECT SUM(p.n) FROM words p WHERE p.word = v.word
                       AND p.month >= m.month - INTERVAL 12 MONTH AND p.month < m.month), 0) AS b,
             (SELECT SUM(p.n) FROM months p WHERE p.month >= m.month - INTERVAL 12 MONTH AND p.month < m.month) AS before
      FROM months m JOIN words v ON v.month = m.month
      WHERE m.month BETWEEN {_d(S.replay_first_month)} AND {_d(S.as_of)}),
cells AS (SELECT *, unnest([a, total - a, b, before - b]) AS o,
                 unnest([total * (a + b) / (total + before), total * (1 - (a + b) / (total + before)),
                         before * (a + b) / (total + before), before * (1 - (a + b) / (total + before))]) AS e
          FROM c WHERE before > 0 AND a / total > b / before),
scores AS (SELECT month, word, a, b, round(2 * SUM(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 6) AS score
           FROM cells GROUP BY 1, 2, 3, 4)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, word) AS rank, word,
       a AS tickets, CAST(b AS BIGINT) AS tickets_before, score
FROM scores QUALIFY rank <= 20"""

REFERENCE_SQL: dict[str, str] = {
    "build_daily_counts": DAILY,
    "build_queue_daily_counts": QUEUE_DAILY,
    "all_groups_daily_counts": GROUP_DAILY,
    "working_mode_daily_counts":
        f"SELECT * FROM ({DAILY}) WHERE day BETWEEN {_d(S.working_start)} AND {_d(S.working_end)} ORDER BY day",
    "queue_volume":
        f"SELECT {BUCKET} AS series, COUNT(ticket_id) AS cnt FROM ticket_export GROUP BY 1 ORDER BY COUNT(*) DESC",
    "queue_daily_pivot": f"""
SELECT day, CAST(COALESCE(SUM(y) FILTER (WHERE series = '{Q1}'), 0) AS BIGINT) AS q1,
       CAST(COALESCE(SUM(y) FILTER (WHERE series = '{Q2}'), 0) AS BIGINT) AS q2,
       CAST(COALESCE(SUM(y) FILTER (WHERE series = '{OTHER}'), 0) AS BIGINT) AS other
FROM ({QUEUE_DAILY}) GROUP BY day ORDER BY day NULLS FIRST""",
    "dense_queue_daily_series": f"""
SELECT s.series, CAST(g.d AS DATE) AS day, CAST(COALESCE(q.y, 0) AS BIGINT) AS y
FROM (VALUES ('{Q1}'), ('{Q2}'), ('{OTHER}')) s(series)
CROSS JOIN generate_series({_d(S.working_start)}, {_d(S.working_end)}, INTERVAL 1 DAY) g(d)
LEFT JOIN ({QUEUE_DAILY}) q ON q.series = s.series AND q.day = CAST(g.d AS DATE)""",
    "calendar_holiday_flags": f"""
SELECT q.series, q.day, q.y, CASE WHEN h.day IS NULL THEN 0 ELSE 1 END AS is_holiday, h.holiday_name
FROM ({QUEUE_DAILY}) q
LEFT JOIN (SELECT day, MIN(holiday_name) AS holiday_name FROM work_calendar
           WHERE calendar_code = '{S.company_calendar}' AND is_holiday = 1 GROUP BY day) h ON h.day = q.day
WHERE q.day IS NOT NULL""",
    "publish_model_frames": _frames_long(),
    "holiday_day_counts": f"""
SELECT 'cal_training' AS frame, COUNT(*) AS n FROM ({DAILY})
WHERE day BETWEEN {_d(S.train_start)} AND {_d(S.cal_train_end)} AND day IN ({HOLIDAY_LIST})
UNION ALL
SELECT 'cal_testing', COUNT(*) FROM ({DAILY})
WHERE day BETWEEN {_d(S.test_start)} AND {_d(S.test_end)} AND day IN ({HOLIDAY_LIST})""",
    "fit_simple_forecast": _fit_query(SIMPLE_OBS, False, public_keys=False),
    "fit_holiday_forecast": _fit_query(HOLIDAY_OBS, True, public_keys=False),
    "fit_queue_forecast": _fit_query(QUEUE_HOL_OBS, True),
    "fit_anomaly_detector": _fit_query(QUEUE_HOL_OBS, True),
    "monthly_retrain": _fit_query(QUEUE_ALL_OBS, False),
    "simple_forecast_horizon": SIMPLE_HORIZON,
    "holiday_forecast_on_frame": HOLIDAY_ON_FRAME,
    "queue_forecast_on_frame": QUEUE_ON_FRAME,
    "queue_forecast_horizon": QUEUE_HORIZON,
    "next_30_day_totals": f"""
SELECT series, CAST(round(SUM(forecast)) AS BIGINT) AS next_month_tickets
FROM ({QUEUE_HORIZON}) GROUP BY series ORDER BY series""",
    "all_groups_forecast": _horizon_query(GROUP_ALL_OBS, False, S.horizon_level),
    "queue_anomaly_detection": QUEUE_ANOMALY_SCORES,
    "other_queue_anomalies": f"SELECT * FROM ({QUEUE_ANOMALY_SCORES}) WHERE is_anomaly AND series = '{OTHER}'",
    "anomaly_counts_by_queue": f"""
SELECT series, is_anomaly, COUNT(*) AS num_records FROM ({QUEUE_ANOMALY_SCORES})
WHERE is_anomaly GROUP BY series, is_anomaly ORDER BY num_records DESC""",
    "anomaly_overlay": f"""
SELECT t.ts, t.y, a.forecast, CASE WHEN a.is_anomaly THEN 200 ELSE 0 END AS marker
FROM (SELECT series, CAST(day AS TIMESTAMP) AS ts, CAST(y AS BIGINT) AS y FROM ({GRP_TESTING_ROWS})) t
JOIN ({QUEUE_ANOMALY_SCORES}) a ON a.series = t.series AND a.ts = t.ts
WHERE t.series = '{Q2}'""",
    "all_groups_anomaly_scan": "WITH " + model_ctes(GROUP_HOL_OBS, ["series"], True) + score_select(
        f"SELECT f.series, CAST(gs.d AS DATE) AS day, COALESCE(g.y, 0) AS y FROM m_fit f "
        f"CROSS JOIN generate_series({_d(S.test_start)}, {_d(S.grp_test_end)}, INTERVAL 1 DAY) gs(d) "
        f"LEFT JOIN ({GROUP_DAILY}) g ON g.ticket_group = f.series AND g.day = CAST(gs.d AS DATE)",
        ["series"], S.score_level, _flag("p.day")),
    "monthly_anomaly_replay": MONTHLY_ANOMALY_REPLAY,
    "forecast_feature_importance": QUEUE_IMPORTANCE,
    "top_two_features": f"SELECT * FROM ({QUEUE_IMPORTANCE}) WHERE rank < 3 ORDER BY series, rank",
    "anomaly_feature_importance": f"SELECT * FROM ({QUEUE_IMPORTANCE}) WHERE rank < 3 ORDER BY series, rank",
    "single_series_feature_importance": f"""
SELECT 'simple' AS model, rank, feature, score FROM ({_importance_sql(SIMPLE_OBS, False)})
UNION ALL
SELECT 'holiday', rank, feature, score FROM ({_importance_sql(HOLIDAY_OBS, True)})""",
    "forecast_backtest_metrics": QUEUE_METRICS,
    "series_metrics_lookup": f"SELECT * FROM ({QUEUE_METRICS}) WHERE series = '{OTHER}'",
    "anomaly_detector_metrics": f"SELECT * FROM ({QUEUE_METRICS}) WHERE series = '{Q1}'",
    "holiday_feature_gain": f"""
SELECT COALESCE(a.series, b.series) AS series, COALESCE(a.metric, b.metric) AS metric,
       a.value AS without_holiday, b.value AS with_holiday
FROM ({QUEUE_METRICS_NO_H}) a FULL JOIN ({QUEUE_METRICS}) b ON a.series = b.series AND a.metric = b.metric""",
    "single_series_backtest_metrics": f"""
SELECT 'simple' AS model, metric, value FROM ({_backtest_metrics(SINGLE_DAILY, S.train_start, S.train_end, False, "series")})
UNION ALL
SELECT 'holiday', metric, value FROM ({_backtest_metrics(SINGLE_DAILY, S.train_start, S.cal_train_end, True, "series")})""",
    "model_catalog_listing": " UNION ALL ".join([
        _fit_summary(S.model_names["simple"], "forecast", SIMPLE_OBS),
        _fit_summary(S.model_names["holiday"], "forecast", HOLIDAY_OBS),
        _fit_summary(S.model_names["queue_holiday"], "forecast", QUEUE_HOL_OBS),
        _fit_summary(S.model_names["queue"], "forecast", QUEUE_ALL_OBS),
        _fit_summary(S.model_names["anomaly"], "anomaly", QUEUE_HOL_OBS)]),
    "monthly_backfill_replay": MONTHLY_BACKFILL_REPLAY,
    "simple_forecast_experiment": _timeline(
        _single_frame(S.train_start, S.train_end), _single_frame(S.test_start, S.test_end),
        {"forecast": SIMPLE_HORIZON}),
    "holiday_forecast_experiment": _timeline(
        _single_frame(S.train_start, S.cal_train_end), _single_frame(S.test_start, S.test_end),
        {"simple_forecast": SIMPLE_HORIZON, "cal_forecast": HOLIDAY_ON_FRAME}),
    "queue_forecast_experiment": _timeline(
        _queue_frame(S.train_start, S.cal_train_end, OTHER), _queue_frame(S.test_start, S.grp_test_end, OTHER),
        {"forecast": f"SELECT * FROM ({QUEUE_ON_FRAME}) WHERE series = '{OTHER}'"}),
    "queue_weekday_profile": f"""
WITH d AS (
  SELECT s.series, CAST(g.d AS DATE) AS day, COALESCE(q.y, 0) AS y
  FROM (VALUES ('{Q1}'), ('{Q2}'), ('{OTHER}')) s(series)
  CROSS JOIN generate_series({_d(S.working_start)}, {_d(S.working_end)}, INTERVAL 1 DAY) g(d)
  LEFT JOIN ({QUEUE_DAILY}) q ON q.series = s.series AND q.day = CAST(g.d AS DATE)),
per AS (SELECT series, isodow(day) - 1 AS weekday, COUNT(*) AS days, SUM(y) AS tickets FROM d GROUP BY 1, 2)
SELECT series, weekday, days, CAST(tickets AS BIGINT) AS tickets, tickets / days AS avg_tickets,
       CASE WHEN SUM(tickets) OVER (PARTITION BY series) > 0
            THEN tickets / SUM(tickets) OVER (PARTITION BY series) ELSE 0 END AS share
FROM per ORDER BY series, weekday""",
    "prediction_log_runs": """
WITH c AS (SELECT series, ts, forecast, lower_bound, upper_bound, run_ts, model, COUNT(*) AS copies
           FROM forecast_log GROUP BY ALL),
s AS (SELECT model, run_ts, series, SUM(copies) AS r, COUNT(*) AS dr, MIN(CAST(ts AS DATE)) AS f,
             MAX(CAST(ts AS DATE)) AS l, COUNT(DISTINCT CAST(ts AS DATE)) AS days,
             SUM(CASE WHEN forecast IS NULL THEN copies ELSE 0 END) AS nf
      FROM c GROUP BY 1, 2, 3)
SELECT model, run_ts, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(r) - SUM(dr) AS BIGINT) AS duplicate_rows,
       COUNT(*) AS series, MIN(f) AS first_day, MAX(l) AS last_day, MAX(days) AS max_days_per_series,
       CAST(SUM(nf) AS BIGINT) AS null_forecasts
FROM s GROUP BY 1, 2""",
    "interval_calibration": _backtest_cte(QUEUE_DAILY, S.train_start, S.cal_train_end, True) + f""",
lv AS ({_CAL_LEVELS})
SELECT bt.series, lv.level, COUNT(*) AS days,
       AVG(CASE WHEN abs(bt.y - bt.forecast) <= lv.z * bt.se THEN 1.0 ELSE 0.0 END) AS coverage,
       AVG(CASE WHEN abs(bt.y - bt.forecast) <= lv.z * bt.se THEN 1.0 ELSE 0.0 END) - lv.level AS gap
FROM bt, lv WHERE bt.upper_bound IS NOT NULL
GROUP BY bt.series, lv.level, lv.z ORDER BY bt.series, lv.level""",
    "queue_backlog": f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY ticket_id
           ORDER BY loaded_at DESC,
                    COALESCE(last_update_time, TIMESTAMP '0001-01-01') DESC,
                    COALESCE(closed_time, TIMESTAMP '0001-01-01') DESC,
                    COALESCE(created_time, TIMESTAMP '0001-01-01') DESC,
                    COALESCE(ticket_group, '') DESC) AS rn
  FROM ticket_export WHERE ticket_id IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE rn = 1),
rec AS (SELECT {BUCKET} AS series, CAST(created_time AS DATE) AS od, CAST(closed_time AS DATE) AS cd
        FROM latest WHERE created_time IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series({_d(S.working_start)}, {_d(S.working_end)}, INTERVAL 1 DAY) g(d))
SELECT s.series, days.day,
       (SELECT COUNT(*) FROM rec r WHERE r.series = s.series AND r.od = days.day) AS opened,
       (SELECT COUNT(*) FROM rec r WHERE r.series = s.series AND r.cd = days.day) AS closed,
       (SELECT COUNT(*) FROM rec r WHERE r.series = s.series AND r.od <= days.day
          AND (r.cd IS NULL OR r.cd > days.day)) AS backlog
FROM (SELECT DISTINCT series FROM rec UNION SELECT DISTINCT series FROM rec) s, days""",
    "forecast_revision_drift": """
WITH r AS (SELECT DISTINCT model, series, ts, run_ts, forecast FROM forecast_log)
SELECT cur.model, cur.series, cur.ts, cur.run_ts, cur.forecast, p.run_ts AS previous_run_ts,
       p.forecast AS previous_forecast, cur.forecast - p.forecast AS revision
FROM r cur
JOIN r p ON p.model = cur.model AND p.series = cur.series AND p.ts = cur.ts
        AND p.run_ts = (SELECT MAX(q.run_ts) FROM r q WHERE q.model = cur.model AND q.series = cur.series
                        AND q.ts = cur.ts AND q.run_ts < cur.run_ts)""",
    "queue_share_forecast": f"""
WITH q AS ({QUEUE_HORIZON}),
t AS ({_horizon_query(TOTAL_ALL_OBS, False, S.horizon_level, with_series=False)}),
d AS (SELECT ts, SUM(forecast) AS queue_sum FROM q GROUP BY ts)
SELECT q.series, q.ts, q.forecast, CASE WHEN d.queue_sum <> 0 THEN q.forecast / d.queue_sum END AS share,
       d.queue_sum, t.forecast AS total_forecast, d.queue_sum - t.forecast AS gap
FROM q JOIN d ON d.ts = q.ts LEFT JOIN t ON t.ts = q.ts""",
    "queue_mix_shift": f"""
WITH per AS (SELECT series, CAST(date_trunc('month', day) AS DATE) AS month, SUM(y) AS tickets
             FROM ({QUEUE_DAILY}) WHERE day IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT series, month, tickets,
              CASE WHEN SUM(tickets) OVER (PARTITION BY month) > 0
                   THEN tickets / SUM(tickets) OVER (PARTITION BY month) END AS share FROM per)
SELECT a.series, a.month, CAST(a.tickets AS BIGINT) AS tickets, a.share, b.share AS prev_year_share,
       a.share - b.share AS shift
FROM sh a LEFT JOIN sh b ON b.series = a.series AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
ORDER BY a.series, a.month""",
    "latest_run_rows": f"""
SELECT * FROM forecast_log
WHERE run_ts = (SELECT MAX(run_ts) FROM forecast_log) AND model = '{S.production_model}'""",
    "next_month_totals": f"""
SELECT series, CAST(round(SUM(forecast)) AS BIGINT) AS next_month_tickets FROM forecast_log
WHERE run_ts = (SELECT MAX(run_ts) FROM forecast_log) AND model = '{S.production_model}'
GROUP BY series ORDER BY series""",
    "next_month_totals_per_model": """
SELECT l.model, l.series, l.run_ts, CAST(round(SUM(l.forecast)) AS BIGINT) AS next_month_tickets
FROM forecast_log l JOIN (SELECT model, MAX(run_ts) AS run_ts FROM forecast_log GROUP BY model) m
  ON m.model = l.model AND m.run_ts = l.run_ts
GROUP BY l.model, l.series, l.run_ts""",
    "forecast_log_accuracy": f"""
WITH l AS (SELECT DISTINCT * FROM forecast_log
           WHERE series IN {_LOG_BUCKETS} AND forecast IS NOT NULL AND CAST(ts AS DATE) <= {_d(S.as_of)}),
j AS (SELECT l.*, CAST(COALESCE(q.y, 0) AS DOUBLE) AS y FROM l
      LEFT JOIN ({QUEUE_DAILY}) q ON q.series = l.series AND q.day = CAST(l.ts AS DATE))
SELECT model, run_ts, series, COUNT(*) AS n_days, AVG(abs(forecast - y)) AS mae, AVG(forecast - y) AS bias,
       AVG(CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                THEN CASE WHEN lower_bound <= y AND y <= upper_bound THEN 1.0 ELSE 0.0 END END) AS coverage
FROM j GROUP BY model, run_ts, series""",
    "run_total_vs_actual": f"""
WITH l AS (SELECT DISTINCT * FROM forecast_log WHERE series IN {_LOG_BUCKETS}),
runs AS (SELECT model, run_ts FROM l GROUP BY 1, 2 HAVING MAX(CAST(ts AS DATE)) <= {_d(S.as_of)}),
d AS (SELECT l.model, l.run_ts, l.series, CAST(l.ts AS DATE) AS day, SUM(l.forecast) AS f
      FROM l JOIN runs USING (model, run_ts) GROUP BY 1, 2, 3, 4)
SELECT d.model, d.run_ts, d.series, COUNT(*) AS n_days, SUM(d.f) AS forecast_total,
       CAST(COALESCE(SUM(q.y), 0) AS BIGINT) AS actual_total
FROM d LEFT JOIN ({QUEUE_DAILY}) q ON q.series = d.series AND q.day = d.day
GROUP BY 1, 2, 3""",
    "export_rejects": """
SELECT ticket_id, ticket_group, created_time, source_file, loaded_at,
       CASE WHEN ticket_id IS NULL THEN 'missing_ticket_id' ELSE 'missing_created_time' END AS reason
FROM ticket_export WHERE ticket_id IS NULL OR created_time IS NULL""",
    "export_file_summary": """
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ticket_id IS NULL) AS null_ticket_ids,
       COUNT(*) FILTER (WHERE created_time IS NULL) AS null_created_times,
       COUNT(DISTINCT ticket_id) AS distinct_ticket_ids,
       MIN(CAST(created_time AS DATE)) AS min_created_day, MAX(CAST(created_time AS DATE)) AS max_created_day,
       MIN(loaded_at) AS loaded_from, MAX(loaded_at) AS loaded_to
FROM ticket_export GROUP BY source_file""",
    "late_arrival_restatements": f"""
WITH t AS (SELECT *, ticket_id IS NOT NULL AND created_time IS NOT NULL
                     AND created_time < CAST(date_trunc('month', loaded_at) - INTERVAL 1 MONTH AS TIMESTAMP) AS late
           FROM ticket_export)
SELECT source_file, COUNT(ticket_id) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       MIN(CAST(created_time AS DATE)) FILTER (WHERE late) AS earliest_late_day,
       COUNT(DISTINCT CASE WHEN late THEN {BUCKET} || '|' || CAST(CAST(created_time AS DATE) AS VARCHAR) END)
         AS restated_days
FROM t GROUP BY source_file""",
    "duplicate_ticket_impact": f"""
SELECT {BUCKET} AS series, {DAY} AS day, COUNT(*) AS y, COUNT(DISTINCT ticket_id) AS distinct_tickets,
       COUNT(*) - COUNT(DISTINCT ticket_id) AS extra_rows
FROM ticket_export WHERE ticket_id IS NOT NULL AND created_time IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > COUNT(DISTINCT ticket_id)""",
    "merge_export_into_rollup": f"""
WITH before AS (SELECT {BUCKET} AS series, {DAY} AS day, COUNT(ticket_id) AS y FROM ticket_export
                WHERE loaded_at < {_C} GROUP BY 1, 2),
after AS ({QUEUE_DAILY})
SELECT a.series, a.day, a.y, b.y IS NULL OR b.y <> a.y AS changed
FROM after a LEFT JOIN before b ON a.series = b.series AND a.day IS NOT DISTINCT FROM b.day""",
    "working_period_detection": WORKING_PHASES,
    "anomaly_day_drivers": ANOMALY_DRIVERS,
    "best_method_forecast": BEST_METHODS,
    "logged_forecast_parity": LOGGED_PARITY,
}
