"""The outage-resistant fit and the bounds of horizon totals, against plain NumPy."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pytest

from volumecast.operators import forecast as fc
from volumecast.operators.resistant import MIN_SCALE, SCALE_WEIGHT, TUNING, refit_resistant, resistant_fit

START = dt.date(2022, 1, 3)  # a Monday
HOLIDAYS = [START + dt.timedelta(days=t) for t in (9, 31, 80)]


def made_up_counts(n, seed, burst=()):
    rng = np.random.default_rng(seed)
    return [int(rng.poisson(20 + 0.05 * t + 8 * (t % 7 == 0))) + (400 if t in burst else 0) for t in range(n)]


def series_rows(name, counts):
    return [(name, START + dt.timedelta(days=t), y) for t, y in enumerate(counts)]


def design(n, first=0, with_holiday=True):
    days = [START + dt.timedelta(days=t) for t in range(first, first + n)]
    x = np.array([[float(d.weekday() == w) for w in range(7)] + [(d - START).days, float(d in HOLIDAYS)] for d in days])
    return x if with_holiday else x[:, :8]


def loss_gradient(x, y, beta, s):
    """Derivatives of the loss by each coefficient and by s."""
    z = (y - x @ beta) / s
    clipped = np.clip(z, -TUNING, TUNING)
    return x.T @ clipped, SCALE_WEIGHT * (len(y) - x.shape[1]) - (clipped ** 2).sum() / 2


@pytest.mark.parametrize("seed", range(20))
def test_fit_is_at_the_minimum(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(12, 300))
    y = np.array(made_up_counts(n, seed, burst=rng.integers(0, n, n // 6)), float)
    x = design(n)
    x = x[:, x.any(axis=0)]
    beta, s = resistant_fit(x, y)
    by_coefficient, by_scale = loss_gradient(x, y, beta, s)
    assert np.abs(by_coefficient).max() < 1e-6 * n * n
    # The loss is convex, so a point without slope is the minimum; at the smallest scale it may rise.
    assert abs(by_scale) < 1e-6 if s > MIN_SCALE else by_scale > -1e-6


def test_training_outage_no_longer_hides_one_in_testing(spark):
    burst = range(100, 128, 2)
    rows = series_rows("hit", made_up_counts(200, 1, burst)) + series_rows("calm", made_up_counts(200, 2)) + [("short", START, 3)]
    daily = spark.createDataFrame(rows, "series string, day date, y long")
    end = START + dt.timedelta(days=199)
    dense = fc.training_days(daily, ["series"], end, HOLIDAYS)
    plain = fc.fit(dense, ["series"], end, True)
    robust = refit_resistant(plain, dense, ["series"])
    day = START + dt.timedelta(days=203)
    later = spark.createDataFrame([(s, day, y, 0) for s, y in [("hit", 120), ("calm", 30)]], "series string, day date, y long, h int")

    def flags(model):
        return {r.series: r.is_anomaly for r in fc.score_anomalies(model, later, ["series"], 0.95, "y", "h").collect()}

    assert flags(plain) == {"hit": False, "calm": False}
    assert flags(robust) == {"hit": True, "calm": False}
    models = {r.series: r for r in robust.collect()}
    beta, s = resistant_fit(design(200), np.array(made_up_counts(200, 1, burst), float))
    assert models["hit"].weekday_levels == pytest.approx(list(beta[:7]), abs=1e-6)
    assert [models["hit"].trend, models["hit"].holiday, models["hit"].sigma] == pytest.approx([*beta[7:], s], abs=1e-6)
    assert set(models) == {"hit", "calm", "short"}


def test_total_bounds_match_numpy(spark):
    counts = made_up_counts(100, 3)
    rows = series_rows("long", counts) + series_rows("two_days", [5, 7]) + series_rows("flat", [4] * 100)
    daily = spark.createDataFrame(rows, "series string, day date, y long")
    end = START + dt.timedelta(days=99)
    for holidays in (None, HOLIDAYS):
        model = fc.fit_daily(daily.where("series != 'two_days'"), ["series"], end, holidays)
        got = {r.series: r for r in fc.horizon_totals(model, ["series"], 30, 0.9, holidays).collect()}
        x, y = design(100, with_holiday=holidays is not None), np.array(counts, float)
        ahead = design(30, 100, holidays is not None)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        sigma = np.sqrt(((y - x @ beta) ** 2).sum() / (len(y) - x.shape[1]))
        u = ahead.sum(axis=0)
        half = NormalDist().inv_cdf(0.95) * sigma * np.sqrt(30 + u @ np.linalg.inv(x.T @ x) @ u)
        total = (ahead @ beta).sum()
        assert [got["long"][i] for i in (1, 2, 3)] == pytest.approx([total, total - half, total + half])
        assert got["flat"].forecast_total == pytest.approx(120)
    # Two training days: only their weekdays have a forecast, and no interval can be given.
    short = fc.fit_daily(daily.where("series = 'two_days'"), ["series"], START + dt.timedelta(days=1), None)
    row = fc.horizon_totals(short, ["series"], 7).first()
    assert (row.forecast_total, row.lower_bound, row.upper_bound) == (pytest.approx(12), None, None)
    none = fc.horizon_totals(short, ["series"], 5).first()
    assert (none.series, none.forecast_total, none.lower_bound) == ("two_days", None, None)
