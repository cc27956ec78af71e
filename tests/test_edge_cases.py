"""Counting and framing rules on hand-written tickets with the awkward cases."""

import datetime as dt

import pytest

from volumecast.operators import frames as fr
from volumecast.operators import rollup
from volumecast.operators.reports import forecast_timeline
from volumecast.functions.columns import round_to_long

KEEP = ("A", "B")
T = dt.datetime


@pytest.fixture()
def tickets(spark):
    # Ticket rows made up for the test.
    rows = [
        (1, "A", T(2022, 12, 31, 23, 59, 59, 999999)),  # last microsecond of a day
        (2, "A", T(2023, 1, 1, 0, 0, 0)),               # split boundary, exact midnight
        (3, "A", T(2023, 1, 1, 9, 30)),
        (None, "A", T(2023, 1, 1, 10, 0)),              # no id: not counted
        (4, "B", T(2023, 1, 2, 8, 0)),
        (4, "B", T(2023, 1, 2, 8, 0)),                  # repeated row: counted again
        (5, "Billing", T(2023, 1, 2, 9, 0)),            # other queue
        (6, None, T(2023, 1, 4, 12, 0)),                # NULL queue goes to Other
        (7, "B", None),                                 # NULL time: its own day
        (8, "a", T(2023, 1, 4, 13, 0)),                 # near-miss spelling goes to Other
        (9, "A ", T(2023, 1, 4, 14, 0)),
    ]
    return spark.createDataFrame(rows, "ticket_id long, ticket_group string, created_time timestamp_ntz")


def test_daily_counts(tickets):
    got = {r.day: r.y for r in rollup.daily_counts(tickets).collect()}
    assert got == {dt.date(2022, 12, 31): 1, dt.date(2023, 1, 1): 2, dt.date(2023, 1, 2): 3,
                   dt.date(2023, 1, 4): 3, None: 1}


def test_queue_counts_and_pivot(tickets):
    q = rollup.daily_counts_by_series(tickets, KEEP)
    got = {(r.series, r.day): r.y for r in q.collect()}
    assert got[("A", dt.date(2023, 1, 1))] == 2
    assert got[("B", dt.date(2023, 1, 2))] == 2
    assert got[("Other", dt.date(2023, 1, 4))] == 3
    assert got[("B", None)] == 1
    piv = {r.day: (r.a, r.b, r.other) for r in
           rollup.pivot_series(q, ["A", "B", "Other"], ["a", "b", "other"]).collect()}
    assert piv[dt.date(2022, 12, 31)] == (1, 0, 0)
    assert piv[dt.date(2023, 1, 2)] == (0, 2, 1)
    assert piv[None] == (0, 1, 0)
    daily = {r.day: r.y for r in rollup.daily_counts(tickets).collect()}
    assert all(sum(v) == daily[d] for d, v in piv.items())


def test_queue_volume_sorts_by_rows(tickets):
    got = [(r.series, r.cnt) for r in rollup.series_volume(tickets, KEEP).collect()]
    # A has 4 rows but 3 ids; B and Other have 3 rows each.
    assert got[0] == ("A", 3)
    assert sorted(got) == [("A", 3), ("B", 3), ("Other", 4)]


def test_plain_split_shares_the_boundary_day(tickets):
    daily = rollup.daily_counts(tickets)
    train = fr.slice_days(daily, dt.date(2021, 1, 1), dt.date(2023, 1, 1))
    test = fr.slice_days(daily, dt.date(2023, 1, 1), dt.date(2023, 6, 1))
    assert dt.date(2023, 1, 1) in {r.day for r in train.collect()}
    assert dt.date(2023, 1, 1) in {r.day for r in test.collect()}
    assert None not in {r.day for r in train.collect()}


def test_holiday_flag_and_calendar(spark, tickets):
    daily = rollup.daily_counts(tickets)
    spec = fr.FrameSpec("f", False, dt.date(2023, 1, 1), dt.date(2023, 6, 1), True, True)
    frame = fr.cut_frame(daily, spec, [dt.date(2023, 1, 2)])
    flags = {r.ts: r.is_holiday for r in frame.collect()}
    assert flags[T(2023, 1, 2)] == 1 and flags[T(2023, 1, 1)] == 0
    cal = spark.createDataFrame(
        [("US-CORP", dt.date(2023, 1, 2), 1, "New Year (observed)"),
         ("US-CORP", dt.date(2023, 1, 2), 1, "New Year"),   # repeated holiday row
         ("US-CORP", dt.date(2023, 1, 2), 1, None),
         ("UK-OPS", dt.date(2023, 1, 4), 1, "Other calendar")],
        "calendar_code string, day date, is_holiday int, holiday_name string")
    out = {r.day: (r.is_holiday, r.holiday_name) for r in
           fr.attach_calendar_flags(daily.where("day is not null"), cal, "US-CORP").collect()}
    assert out[dt.date(2023, 1, 2)] == (1, "New Year")
    assert out[dt.date(2023, 1, 4)] == (0, None)
    assert len(out) == 4


def test_timeline_drops_forecast_only_days(spark, tickets):
    daily = rollup.daily_counts(tickets)
    train = fr.cut_frame(daily, fr.FrameSpec("t", False, dt.date(2022, 1, 1), dt.date(2023, 1, 1)))
    test = fr.cut_frame(daily, fr.FrameSpec("s", False, dt.date(2023, 1, 1), dt.date(2023, 6, 1)))
    pred = spark.createDataFrame([(T(2023, 1, 2), 2.5), (T(2023, 1, 3), 9.0)], "ts timestamp_ntz, forecast double")
    rows = forecast_timeline(train, test, {"forecast": pred}, dt.date(2022, 12, 1),
                             dt.date(2023, 1, 1), dt.date(2023, 1, 31)).collect()
    days = [r.ts for r in rows]
    assert T(2023, 1, 3) not in days
    assert days.count(T(2023, 1, 1)) == 2  # in training and in testing
    assert [r.forecast for r in rows if r.ts == T(2023, 1, 2)] == [2.5]
    assert days == sorted(days)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.7,), (None,)], "x double")
    assert [r.v for r in df.select(round_to_long("x").alias("v")).collect()] == [3, -3, 3, None]


def test_dense_series_fills_zero(spark, tickets):
    q = rollup.daily_counts_by_series(tickets, KEEP)
    dense = rollup.dense_daily_series(q, ["A", "B", "Other"], dt.date(2023, 1, 1), dt.date(2023, 1, 4)).collect()
    assert len(dense) == 12
    got = {(r.series, r.day): r.y for r in dense}
    assert got[("A", dt.date(2023, 1, 3))] == 0 and got[("B", dt.date(2023, 1, 2))] == 2
