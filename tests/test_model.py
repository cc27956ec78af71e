"""The forecaster against known answers and an independent least-squares solve."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from volumecast.operators import forecast as fc

START = dt.date(2022, 1, 3)  # a Monday
LEVELS = [120, 110, 105, 100, 95, 60, 50]


def noise_free(spark, hol_t=(9, 31), n=56, extra=None):
    rows = []
    hol = [START + dt.timedelta(days=t) for t in hol_t]
    for t in range(n):
        d = START + dt.timedelta(days=t)
        y = 100 + 2 * t + [20, 10, 5, 0, -5, -40, -50][t % 7] - 30 * (d in hol)
        if extra:
            y += extra(t)
        rows.append(("s", d, y))
    return spark.createDataFrame(rows, "series string, day date, y long"), hol


def test_noise_free_recovery(spark):
    daily, hol = noise_free(spark)
    end = START + dt.timedelta(days=55)
    m = fc.fit_daily(daily, ["series"], end, hol).collect()[0]
    assert m.weekday_levels == pytest.approx(LEVELS)
    assert m.trend == pytest.approx(2.0)
    assert m.holiday == pytest.approx(-30.0)
    assert m.sigma == pytest.approx(0.0, abs=1e-6)
    assert m.n_rows == 56
    pred = fc.forecast_horizon(fc.fit_daily(daily, ["series"], end, hol), ["series"], 30, 0.9).orderBy("ts").collect()
    assert pred[0].ts == dt.datetime(2022, 2, 28)
    assert pred[0].forecast == pytest.approx(232.0)
    assert pred[-1].forecast == pytest.approx(280.0)
    assert sum(p.forecast for p in pred) == pytest.approx(7020.0)


def _numpy_fit(rows, end, hol):
    obs = {d: y for d, y in rows}
    first = min(obs)
    X, Y = [], []
    for k in range((end - first).days + 1):
        d = first + dt.timedelta(days=k)
        x = [0.0] * 7
        x[d.weekday()] = 1.0
        X.append(x + [k, 1.0 if d in hol else 0.0])
        Y.append(obs.get(d, 0))
    X, Y = np.array(X), np.array(Y, float)
    beta = np.linalg.lstsq(X, Y, rcond=None)[0]
    resid = Y - X @ beta
    sigma = np.sqrt(resid @ resid / (len(Y) - X.shape[1]))
    return first, X, beta, sigma


def test_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    rows = []
    for t in range(300):
        d = START + dt.timedelta(days=t)
        if rng.random() < 0.2:
            continue  # a day without tickets: filled with 0
        rows.append((d, int(rng.poisson(15 + 0.05 * t + 4 * (d.weekday() == 0)))))
    end = START + dt.timedelta(days=299)
    hol = [START + dt.timedelta(days=k) for k in (4, 60, 61, 200, 251)]
    first, X, beta, sigma = _numpy_fit(rows, end, hol)
    daily = spark.createDataFrame([("n", d, y) for d, y in rows], "series string, day date, y long")
    model = fc.fit_daily(daily, ["series"], end, hol)
    m = model.collect()[0]
    assert m.weekday_levels == pytest.approx(list(beta[:7]), rel=1e-9)
    assert m.trend == pytest.approx(beta[7], rel=1e-9)
    assert m.holiday == pytest.approx(beta[8], rel=1e-9)
    assert m.sigma == pytest.approx(sigma, rel=1e-9)
    # Interval width against the matrix form x0' (X'X)^-1 x0.
    day = end + dt.timedelta(days=5)
    x0 = np.zeros(9)
    x0[day.weekday()] = 1
    x0[7] = (day - first).days
    x0[8] = 1
    se = sigma * np.sqrt(1 + x0 @ np.linalg.inv(X.T @ X) @ x0)
    row = spark.createDataFrame([("n", day, 1)], "series string, day date, h int")
    p = fc.predict(model, row, ["series"], 0.95, "h").collect()[0]
    assert p.forecast == pytest.approx(x0 @ beta, rel=1e-9)
    assert (p.upper_bound - p.forecast) == pytest.approx(fc.z_value(0.95) * se, rel=1e-9)


def test_planted_anomalies_are_flagged(spark):
    daily, hol = noise_free(spark, extra=lambda t: 1 if t % 2 == 0 else -1)
    end = START + dt.timedelta(days=55)
    model = fc.fit_daily(daily, ["series"], end, hol)
    rows = []
    for t in range(56, 86):
        d = START + dt.timedelta(days=t)
        y = 100 + 2 * t + [20, 10, 5, 0, -5, -40, -50][t % 7]
        y += 50 if t == 60 else -50 if t == 70 else 0
        rows.append(("s", d, y, 0))
    scored = fc.score_anomalies(model, spark.createDataFrame(rows, "series string, day date, y long, h int"),
                                ["series"], 0.95, "y", "h")
    flagged = sorted(r.day for r in scored.where("is_anomaly").collect())
    assert flagged == [START + dt.timedelta(days=60), START + dt.timedelta(days=70)]


def test_degenerate_inputs_do_not_raise(spark):
    d0 = dt.date(2023, 3, 1)
    daily = spark.createDataFrame(
        [("one", d0, 5)]
        + [("const", d0 + dt.timedelta(days=k), 4) for k in range(20)],
        "series string, day date, y long")
    model = fc.fit_daily(daily, ["series"], d0 + dt.timedelta(days=19), [dt.date(2000, 1, 1)])
    by = {r.series: r for r in model.collect()}
    one = by["one"]
    assert one.n_rows == 20 and one.trend is not None  # filled to train_end with zeros
    const = by["const"]
    assert const.trend == pytest.approx(0.0, abs=1e-12)
    assert const.holiday == 0.0  # the flag is always 0: not identifiable
    assert const.sigma == pytest.approx(0.0, abs=1e-9)
    single = spark.createDataFrame([("x", d0, 3)], "series string, day date, y long")
    m1 = fc.fit_daily(single, ["series"], d0, None).collect()[0]
    assert m1.sigma is None and m1.trend == 0.0
    assert m1.weekday_levels[d0.weekday()] == 3.0
    assert sum(v is None for v in m1.weekday_levels) == 6
    rows = spark.createDataFrame([("x", d0 + dt.timedelta(days=7)), ("x", d0 + dt.timedelta(days=8)),
                                  ("unseen", d0)], "series string, day date")
    p = {(r.series, r.day): r for r in fc.predict(fc.fit_daily(single, ["series"], d0, None), rows, ["series"]).collect()}
    assert p[("x", d0 + dt.timedelta(days=7))].forecast == 3.0
    assert p[("x", d0 + dt.timedelta(days=7))].lower_bound is None
    assert p[("x", d0 + dt.timedelta(days=8))].forecast is None  # weekday never trained
    assert p[("unseen", d0)].forecast is None


def test_series_are_independent_and_expanding_fit_matches_refits(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in ("a", "b"):
        for t in range(200):
            rows.append((s, START + dt.timedelta(days=t), int(rng.poisson(10 if s == "a" else 40))))
    daily = spark.createDataFrame(rows, "series string, day date, y long")
    end = START + dt.timedelta(days=199)
    both = {r.series: r for r in fc.fit_daily(daily, ["series"], end, None).collect()}
    only_a = fc.fit_daily(daily.where("series = 'a'"), ["series"], end, None).collect()[0]
    assert both["a"].weekday_levels == pytest.approx(only_a.weekday_levels)
    origins = [START + dt.timedelta(days=k) for k in (60, 90, 150)]
    dense = fc.training_days(daily, ["series"], end, None)
    expanding = {(r.series, r.origin): r for r in fc.fit_expanding(dense, ["series"], origins, False).collect()}
    for o in origins:
        refit = fc.fit_daily(daily, ["series"], o - dt.timedelta(days=1), None).collect()
        for r in refit:
            e = expanding[(r.series, o)]
            assert e.train_end == o - dt.timedelta(days=1)
            assert e.weekday_levels == pytest.approx(r.weekday_levels)
            assert e.trend == pytest.approx(r.trend)
            assert e.sigma == pytest.approx(r.sigma)


def test_higher_level_never_narrows(spark):
    daily, hol = noise_free(spark, extra=lambda t: (t * 7919) % 5 - 2)
    model = fc.fit_daily(daily, ["series"], START + dt.timedelta(days=55), hol)
    w90 = fc.forecast_horizon(model, ["series"], 10, 0.9).orderBy("ts").collect()
    w99 = fc.forecast_horizon(model, ["series"], 10, 0.99).orderBy("ts").collect()
    for a, b in zip(w90, w99):
        assert b.upper_bound - b.lower_bound >= a.upper_bound - a.lower_bound


def test_importance_scores_sum_to_one(spark):
    daily, hol = noise_free(spark)
    model = fc.fit_daily(daily, ["series"], START + dt.timedelta(days=55), hol)
    imp = fc.importance(model, ["series"], True).collect()
    assert sum(r.score for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == [1, 2, 3]


def test_rows_after_train_end_never_change_the_fit(spark):
    daily, hol = noise_free(spark, extra=lambda t: (t * 31) % 7 - 3)
    end = START + dt.timedelta(days=40)
    later = spark.createDataFrame([("s", end + dt.timedelta(days=k), 10_000) for k in range(1, 30)],
                                  "series string, day date, y long")
    a = fc.fit_daily(daily.where(F.col("day") <= end), ["series"], end, hol).collect()[0]
    b = fc.fit_daily(daily.unionByName(later), ["series"], end, hol).collect()[0]
    assert a.weekday_levels == pytest.approx(b.weekday_levels)
    assert (a.trend, a.holiday, a.sigma, a.n_rows) == pytest.approx((b.trend, b.holiday, b.sigma, b.n_rows))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), days=st.integers(30, 120), gap=st.floats(0.0, 0.5))
def test_random_series_match_numpy(spark, seed, days, gap):
    rng = np.random.default_rng(seed)
    rows = [(START + dt.timedelta(days=t), int(rng.poisson(8 + 0.05 * t)))
            for t in range(days) if t == 0 or rng.random() >= gap]
    end = START + dt.timedelta(days=days - 1)
    hol = sorted({START + dt.timedelta(days=int(k)) for k in rng.integers(0, days, 3)})
    first, X, beta, sigma = _numpy_fit(rows, end, hol)
    daily = spark.createDataFrame([("r", d, y) for d, y in rows], "series string, day date, y long")
    m = fc.fit_daily(daily, ["series"], end, hol).collect()[0]
    fitted = np.array(m.weekday_levels + [m.trend, m.holiday])
    # Compare fitted values, which are unique even when a coefficient is not.
    assert np.allclose(X @ fitted, X @ beta, atol=1e-7)
    if np.linalg.matrix_rank(X) == X.shape[1]:
        assert m.sigma == pytest.approx(sigma, rel=1e-7)
