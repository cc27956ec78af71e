"""Outages: stretches of hours in which a series gets far more tickets than usual."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before an hour's day that say what is usual, a whole number of weeks.
HISTORY_DAYS = 56
MAX_HOURS = 24
#: Least score of an outage, and the difference below which two scores are equal.
MIN_SCORE, TIE = 15.0, 1e-9


def expected_counts(y: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Usual tickets of one series in each hour after the first HISTORY_DAYS days, from its own
    volume in those days before and the share that all series together had in the same hour
    of the week. `y` and `total` have a row for each day and a column for each hour."""
    def before(counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(counts.sum(axis=1))])
        return (sums[HISTORY_DAYS:-1] - sums[:-HISTORY_DAYS - 1])[:, None]

    days = len(y) - HISTORY_DAYS
    same_hour = sum(total[k:k + days] for k in range(0, HISTORY_DAYS, 7))
    weeks = HISTORY_DAYS // 7
    return (before(y) + 1) / weeks * (same_hour + 1) / (before(total) + 7 * 24)


def outage_windows(y: np.ndarray, expected: np.ndarray) -> list[tuple[int, int, int, float, float]]:
    """(start, hours, y, expected, score) of the outages in successive hours: again and again
    the window with the greatest score that overlaps none taken before. Of equal scores the
    earliest start wins, then the shortest. The score is the log-likelihood ratio of the
    count against the expected one."""
    found, sum_y, sum_expected = [], np.zeros(len(y) + 1, np.int64), np.zeros(len(y) + 1)
    for hours in range(1, min(MAX_HOURS, len(y)) + 1):
        sum_y, sum_expected = sum_y[:-1] + y[hours - 1:], sum_expected[:-1] + expected[hours - 1:]
        score = np.where(sum_y > sum_expected,
                         sum_y * np.log(np.maximum(sum_y, 1) / sum_expected) - sum_y + sum_expected, 0)
        start = np.flatnonzero(score >= MIN_SCORE)
        found.append(pd.DataFrame({"start": start, "hours": hours, "y": sum_y[start],
                                   "expected": sum_expected[start], "score": score[start]}))
    if not found:
        return []
    windows = pd.concat(found).sort_values(["start", "hours"], ignore_index=True)
    # Windows compete only with those that they overlap, directly or through others.
    ends = (windows["start"] + windows["hours"]).cummax().shift(fill_value=0)
    taken = []
    for _, rivals in windows.groupby((windows["start"] >= ends).cumsum()):
        while len(rivals):
            best = rivals[rivals["score"] >= rivals["score"].max() - TIE].iloc[0]
            taken.append((int(best.start), int(best.hours), int(best.y), float(best.expected), float(best.score)))
            rivals = rivals[(rivals["start"] >= best.start + best.hours) | (rivals["start"] + rivals["hours"] <= best.start)]
    return taken


def find_outages(hourly: DataFrame, key: str) -> DataFrame:
    """(key, hour, hours, y, expected, score) of each outage in `hourly` (key, hour, y), where
    hours are numbered and the first hour of a day is a multiple of 24.

    One task holds the hours of one series, so its size is bounded by the calendar. No rows,
    or a history of HISTORY_DAYS days or less, give no outages."""
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    schema = f"{key} string, hour int, hours int, y long, expected double, score double"
    if first is None:
        return hourly.sparkSession.createDataFrame([], schema)
    first, last = first // 24 * 24, last // 24 * 24 + 23
    total = hourly.groupBy("hour").agg(F.sum("y").alias("total"))
    grid = hourly.select(key).distinct().select(key, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"))
    dense = grid.join(hourly, [key, "hour"], "left").join(total, "hour", "left").fillna(0, ["y", "total"])

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        y, total = (rows[c].to_numpy(np.int64).reshape(-1, 24) for c in ("y", "total"))
        windows = []
        if len(y) > HISTORY_DAYS:
            windows = outage_windows(y[HISTORY_DAYS:].ravel(), expected_counts(y, total).ravel())
        offset = first + HISTORY_DAYS * 24
        return pd.DataFrame([(rows[key].iloc[0], offset + start, *rest) for start, *rest in windows],
                            columns=[key, "hour", "hours", "y", "expected", "score"])

    return dense.select(key, "hour", "y", "total").groupBy(key).applyInPandas(scan, schema)
