"""Phases, drivers, versions and method choice against plain Python on small made-up series."""

import itertools
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from volumecast.operators import forecast as fc
from volumecast.operators.drivers import day_drivers
from volumecast.operators.history import ticket_versions
from volumecast.operators.methods import forecast_by_best_method
from volumecast.operators.phases import three_phases, weekly_totals, whole_weeks


def best_split(totals, least):
    def cost(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part)
    n = len(totals)
    splits = [(cost(totals[:i]) + cost(totals[i:j]) + cost(totals[j:]), i, j)
              for i, j in itertools.combinations(range(least, n - least + 1), 2) if j - i >= least]
    low = min(splits)[0]
    return min((i, j) for c, i, j in splits if c <= low + 1e-6)


def test_three_phases_match_all_splits(spark):
    rng = random.Random(4)
    weeks, least = 24, 4
    series = {"flat": [5] * weeks, "none": [0] * weeks, "steps": [10] * 7 + [3] * 9 + [8] * 8,
              "ties": [0, 1] * 12, **{f"r{k}": [rng.randint(0, 6) for _ in range(weeks)] for k in range(8)},
              "large": [rng.randint(10**6, 2 * 10**6) for _ in range(weeks)]}
    rows = [(s, k, float(y)) for s, totals in series.items() for k, y in enumerate(totals)]
    got = {}
    for r in three_phases(spark.createDataFrame(rows, "series string, week long, total double"), weeks, least).collect():
        got.setdefault(r.series, {})[r.phase] = (r.first_week, r.weeks, r.weekly_mean)
    for name, totals in series.items():
        i, j = best_split(totals, least)
        want = {p: (a, b - a, sum(totals[a:b]) / (b - a)) for p, (a, b) in enumerate([(0, i), (i, j), (j, weeks)], 1)}
        assert {p: v[:2] for p, v in got[name].items()} == {p: v[:2] for p, v in want.items()}, name
        assert all(abs(got[name][p][2] - want[p][2]) < 1e-6 for p in want)


def test_weeks_are_whole_and_too_few_give_no_phases(spark):
    assert whole_weeks(date(2023, 1, 2), date(2023, 1, 15)) == (date(2023, 1, 2), 2)
    assert whole_weeks(date(2023, 1, 3), date(2023, 1, 14)) == (date(2023, 1, 9), 0)
    daily = spark.createDataFrame([("a", date(2023, 1, 1), 9), ("a", date(2023, 1, 3), 2), ("a", date(2023, 1, 8), 1), ("b", None, 4)],
                                  "series string, day date, y long")
    totals = weekly_totals(daily, date(2023, 1, 2), 2)
    assert sorted(map(tuple, totals.collect())) == [("a", 0, 3.0), ("a", 1, 0.0), ("b", 0, 0.0), ("b", 1, 0.0)]
    assert three_phases(totals, 2).isEmpty()


def test_drivers_add_up_to_the_day_before_the_cut(spark):
    rng = random.Random(6)
    day = date(2023, 3, 8)
    rows = [("Other", day - timedelta(days=rng.choice([0, 0, 0, 7, 14, 56, 63, 1])), rng.choice([None, "", "mail", "phone", "Mail"]), rng.choice("abcdefghij"))
            for _ in range(400)]
    tickets = spark.createDataFrame(rows, "series string, day date, source string, product string")
    explained = spark.createDataFrame([("Other", day)], "series string, day date")
    every = day_drivers(tickets, explained, ["source", "product"], top=None).collect()
    today = sum(r[1] == day for r in rows)
    for i, dimension in ((2, "source"), (3, "product")):
        mine = [r for r in every if r.dimension == dimension]
        assert sum(r.y for r in mine) == today
        want = []
        for value in {r[i] for r in rows if (day - r[1]).days % 7 == 0 and (day - r[1]).days <= 56}:
            y = sum(r[i] == value and r[1] == day for r in rows)
            usual = sum(r[i] == value and (day - r[1]).days in range(7, 57, 7) for r in rows) / 8
            want.append((-abs(y - usual), value is not None, value or "", value, y, usual))
        want = [(rank, w[3], w[4], w[5]) for rank, w in enumerate(sorted(want, key=lambda w: w[:3]), 1)]
        assert sorted((r["rank"], r.value, r.y, r.usual) for r in mine) == want
    assert day_drivers(tickets, explained, ["product"]).count() == 5


def test_versions_skip_unchanged_exports_and_keep_returns(spark):
    def at(month, day=1):
        return datetime(2023, month, day)
    rows = [(1, at(1), at(1), "Open", None, "A", "x"), (1, at(2), at(1), "Open", None, "A", "x"),
            (1, at(3), at(2), "Closed", None, "A", "x"), (1, at(3), at(3), "Pending", None, "A", "x"),
            (1, at(4), at(3), "Open", None, "A", "x"), (1, at(4), at(3), "Open", None, "A", "x"), (None, at(1), at(1), "Open", None, "A", "x")]
    schema = ("ticket_id long, loaded_at timestamp_ntz, last_update_time timestamp_ntz, status string, priority string, "
              "ticket_group string, agent string")
    got = ticket_versions(spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in got] == [
        ("Open", 1, 3, False), ("Pending", 3, 4, False), ("Open", 4, None, True)]


@pytest.mark.parametrize("gaps", [[1, 2, 3, 40], [10, 10]])
def test_refits_at_any_dates_equal_single_fits(spark, gaps):
    rng = random.Random(7)
    start = date(2023, 1, 4)
    daily = spark.createDataFrame([(s, start + timedelta(days=d), rng.randint(0, 50)) for s in "ab" for d in range(0, 90, 2)],
                                  "series string, day date, y long")
    origins = [start + timedelta(days=3 + sum(gaps[:i])) for i in range(len(gaps) + 1)]
    dense = fc.training_days(daily, ["series"], origins[-1] - timedelta(days=1))
    got = {(r.series, r.origin): r for r in fc.fit_expanding(dense, ["series"], origins, False).collect()}
    for origin in origins:
        for want in fc.fit_daily(daily, ["series"], origin - timedelta(days=1)).collect():
            row = got.pop((want.series, origin))
            assert row.n_rows == want.n_rows and abs(row.trend - want.trend) < 1e-9
            assert [None if x is None else round(x, 6) for x in row.weekday_levels] == [None if x is None else round(x, 6) for x in want.weekday_levels]
    assert not got


def test_each_series_gets_its_best_method(spark):
    end = date(2023, 9, 30)
    days = [end - timedelta(days=d) for d in range(200)]
    level = {"trend": lambda d: 500 - (end - d).days, "season": lambda d: 90 if (end - d).days < 110 else 10,
             "young": lambda d: 3}
    rows = [(s, d, y(d)) for s, y in level.items() for d in days if s != "young" or (end - d).days < 20]
    got = forecast_by_best_method(spark.createDataFrame(rows, "series string, day date, y long"), ["series"], end)
    best = {r.series: r for r in got.where(F.col("ts") == F.lit(datetime(2023, 10, 30))).collect()}
    assert best["trend"].method == "linear" and abs(best["trend"].forecast - 530) < 1e-6
    assert best["season"].method == "last_week" and best["season"].forecast == 90
    assert best["young"].method == "linear" and best["young"].rmse is None
    assert got.count() == 90
