"""Refit of the per-series forecaster that outage days in the training period cannot distort.

Least squares lets one burst of tickets lift a whole weekday level and widen the intervals.
Here large residuals count linearly instead of squared (Huber's loss), and the coefficients
are fitted together with the scale s that divides the residuals (Huber's "proposal 2")."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumecast.operators.forecast import WEEKDAYS

#: Residuals beyond this many scales count linearly.
TUNING = 1.345
#: Half the expected value of min(z^2, TUNING^2) for a standard normal z, so that s estimates
#: the standard deviation where errors are normal.
SCALE_WEIGHT = 0.35508
#: Smallest scale, in tickets.
MIN_SCALE = 1.0
MAX_STEPS = 2_000


def _loss(r: np.ndarray, s: float, free: int) -> float:
    """What the fit minimises over the coefficients and s; convex in both together."""
    z = np.abs(r) / s
    rho = np.where(z <= TUNING, z * z / 2, TUNING * z - TUNING ** 2 / 2)
    return s * (rho.sum() + SCALE_WEIGHT * free)


def _best_scale(r: np.ndarray, free: int) -> float:
    """The s >= MIN_SCALE that minimises the loss for given residuals: there the sum of
    min((r/s)^2, TUNING^2) is 2 * SCALE_WEIGHT * free."""
    size = np.sort(np.abs(r))
    squares, beyond = np.cumsum(size ** 2), len(size) - 1 - np.arange(len(size))
    room = 2 * SCALE_WEIGHT * free - TUNING ** 2 * beyond
    # With the i smallest residuals inside, s is sqrt(squares / room); the right i is the
    # first whose next residual lies outside.
    s = np.sqrt(squares / np.where(room > 0, room, np.nan))
    right = s * TUNING <= np.append(size[1:], np.inf)
    return max(MIN_SCALE, float(s[right][0])) if right.any() else MIN_SCALE


def resistant_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Coefficients and scale for a design matrix of full column rank. The scale is None when
    no degrees of freedom are left.

    Alternates between s and the coefficients. Each step takes the better of a reweighted
    least-squares step, which never raises the loss, and a Newton step, which is exact once
    the set of large residuals is known."""
    free = len(y) - x.shape[1]
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    if free <= 0:
        return beta, None
    s = _best_scale(y - x @ beta, free)
    for _ in range(MAX_STEPS):
        r = y - x @ beta
        root = np.sqrt(np.minimum(1, TUNING * s / np.maximum(np.abs(r), 1e-300)))
        inside = np.abs(r) <= TUNING * s
        pull = x[inside].T @ y[inside] + TUNING * s * (x[~inside].T @ np.sign(r[~inside]))
        steps = [np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0],
                 np.linalg.lstsq(x[inside].T @ x[inside], pull, rcond=None)[0]]
        new = min(steps, key=lambda b: _loss(y - x @ b, s, free))
        new_s = _best_scale(y - x @ new, free)
        moved = max(np.abs(x @ (new - beta)).max(), abs(new_s - s))
        beta, s = new, new_s
        if moved <= 1e-11 * max(s, np.abs(y).max()):
            break
    return beta, s


def refit_resistant(model: DataFrame, dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`model`, as fitted by least squares on the training rows `dense`, with its coefficients
    and sigma replaced by the resistant fit. The terms stay those that the data identify.

    One task holds the training days of one series, so its size is bounded by the calendar."""
    keys = list(keys)

    def fit_series(rows: pd.DataFrame) -> pd.DataFrame:
        has_trend, has_holiday = rows["has_trend"].iloc[0], rows["has_holiday"].iloc[0]
        seen = np.unique(rows["w"])
        t = rows["t"].to_numpy(float)
        # Centred and scaled for a well-conditioned fit.
        middle, width = t.mean(), max(t.std(), 1.0)
        columns = [(rows["w"] == w).to_numpy(float) for w in seen]
        columns += [(t - middle) / width] if has_trend else []
        columns += [rows["h"].to_numpy(float)] if has_holiday else []
        beta, s = resistant_fit(np.column_stack(columns), rows["y"].to_numpy(float))
        slopes = list(beta[len(seen):])
        trend = slopes.pop(0) / width if has_trend else 0.0
        levels = dict(zip(seen, beta - trend * middle))
        return pd.DataFrame([[*rows[keys].iloc[0], [levels.get(w) for w in range(WEEKDAYS)], trend,
                              slopes[0] if has_holiday else 0.0, s]],
                            columns=[*keys, "weekday_levels", "trend", "holiday", "sigma"])

    fitted = ["weekday_levels", "trend", "holiday", "sigma"]
    rows = (dense.join(model.select(*keys, "has_trend", "has_holiday"), keys)
            .select(*keys, F.weekday("day").alias("w"), "t", "h", "y", "has_trend", "has_holiday"))
    schema = model.select(*keys, *fitted).schema
    refitted = rows.groupBy(*keys).applyInPandas(fit_series, schema)
    return model.drop(*fitted).join(refitted, keys)
