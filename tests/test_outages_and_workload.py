"""Outage windows and hourly workload against plain Python, on made-up tickets."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from volumecast.operators.outages import find_outages
from volumecast.operators.workload import hour_profiles, spread_over_hours

FIRST = 18_993 * 24  # the first hour of Saturday, 2022-01-01


def outages_by_trial(counts, key):
    """Every window of every length, scored from its definition."""
    hours = [hour for _, hour in counts]
    first, last = min(hours) // 24, max(hours) // 24
    total = Counter()
    for (_, hour), y in counts.items():
        total[hour] += y
    expected = {}
    for day in range(first + 56, last + 1):
        past = range((day - 56) * 24, day * 24)
        g, n = sum(counts.get((key, h), 0) for h in past), sum(total[h] for h in past)
        for h in range(day * 24, day * 24 + 24):
            expected[h] = (g + 1) / 8 * (sum(total[h - 168 * k] for k in range(1, 9)) + 1) / (n + 168)
    windows = []
    for start in expected:
        for length in range(1, 25):
            window = range(start, start + length)
            if window[-1] in expected:
                y, usual = sum(counts.get((key, h), 0) for h in window), sum(expected[h] for h in window)
                score = y * math.log(y / usual) - y + usual if y > usual else 0
                if score >= 15:
                    windows.append((start, length, y, usual, score))
    taken = []
    while windows:
        best = max(w[4] for w in windows)
        taken.append(min(w for w in windows if w[4] >= best - 1e-9))
        end = taken[-1][0] + taken[-1][1]
        windows = [w for w in windows if w[0] >= end or w[0] + w[1] <= taken[-1][0]]
    return sorted(taken)


def test_outages_equal_trying_all_windows(spark):
    rng = random.Random(4)
    counts = Counter()
    for key, rate in (("busy", 900), ("calm", 200), ("rare", 3)):
        for _ in range(rate):
            counts[key, FIRST + rng.randrange(70 * 24)] += 1
    counts["busy", FIRST + 70 * 24 - 30] += 1  # the last day is not complete
    for start, size in ((60 * 24 + 20, 40), (60 * 24 + 27, 25), (62 * 24, 12), (69 * 24 + 22, 30), (20 * 24, 50)):
        for _ in range(size):
            counts["calm", FIRST + start + rng.randrange(6 if start < 69 * 24 else 2)] += 1
    counts["rare", FIRST + 65 * 24] += 9
    counts["rare", FIRST + 65 * 24 + 1] += 9
    hourly = spark.createDataFrame([(*k, y) for k, y in counts.items()], "series string, hour int, y long")
    found = find_outages(hourly, "series").collect()
    assert {r.series for r in found} >= {"calm", "rare"}
    for key in ("busy", "calm", "rare"):
        got = sorted(tuple(r)[1:] for r in found if r.series == key)
        expected = outages_by_trial(counts, key)
        assert [g[:3] for g in got] == [e[:3] for e in expected]
        assert [v for g in got for v in g[3:]] == pytest.approx([v for e in expected for v in e[3:]])


def test_short_or_missing_history_has_no_outages(spark):
    schema = "series string, hour int, y long"
    assert find_outages(spark.createDataFrame([], schema), "series").count() == 0
    assert find_outages(spark.createDataFrame([("a", FIRST, 1), ("a", FIRST + 55 * 24, 999)], schema), "series").count() == 0


def test_daily_forecasts_are_spread_over_hours(spark):
    monday = dt.datetime(2022, 1, 3)
    rows = [("a", monday.replace(hour=9), "01:30:00"), ("a", monday.replace(hour=9, minute=59), "30:00:00"), ("a", monday, None),
            ("a", monday.replace(hour=23), "1:60:00"), ("b", monday, "00:00:30\n"), ("b", monday, "")]
    tickets = spark.createDataFrame(rows, "series string, created_time timestamp_ntz, time_tracked string")
    days = [("a", monday + dt.timedelta(days=7), 8.0), ("a", monday + dt.timedelta(days=8), -2.4), ("b", monday, 3.0),
            ("new", monday, 24.0), ("a", monday + dt.timedelta(days=14), None)]
    daily = spark.createDataFrame(days, "series string, ts timestamp_ntz, forecast double")
    found = {(r.series, r.ts): (r.tickets, r.work_hours) for r in spread_over_hours(daily, hour_profiles(tickets)).collect()}
    assert len(found) == 5 * 24
    next_monday = monday + dt.timedelta(days=7)
    assert [found["a", next_monday.replace(hour=h)][0] for h in (0, 8, 9, 23)] == [2, 0, 4, 2]
    assert found["a", next_monday.replace(hour=9)][1] == pytest.approx(4 * 15.75)
    assert found["a", next_monday.replace(day=11, hour=5)] == pytest.approx((-0.1, -1.575))
    assert found["b", monday] == (3, None)
    assert found["new", monday.replace(hour=7)] == (pytest.approx(1), None)
    assert found["a", monday + dt.timedelta(days=14, hours=3)] == (None, None)
