"""Training, testing and forecasting frames cut from a daily rollup.

A frame is a date slice of a rollup with the model's timestamp (the day at
midnight), the target and, for holiday models, a 0/1 holiday flag. Slices are
plain filters on the day column, so on a stored rollup they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumecast.functions.columns import holiday_flag, midnight_of


def slice_days(daily: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows whose day lies in [start, end], both included; NULL days never match.
    Either end may be open (None)."""
    cond = F.col("day").isNotNull()
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("day") <= F.lit(end))
    return daily.where(cond)


def split_train_test(daily: DataFrame, train: tuple[date, date],
                     test: tuple[date, date]) -> tuple[DataFrame, DataFrame]:
    """Training and test slices by inclusive date ranges. The ranges may share a
    boundary day; keep them apart when the split is used to measure accuracy."""
    return slice_days(daily, *train), slice_days(daily, *test)


def history_as_of(daily: DataFrame, as_of: date) -> DataFrame:
    """All history up to and including ``as_of``. Pass the last complete day:
    a partly loaded day would look like a drop in volume."""
    return slice_days(daily, None, as_of)


@dataclass(frozen=True)
class FrameSpec:
    """A named frame: which rollup it cuts, its days and its columns."""
    name: str
    by_series: bool
    start: date | None
    end: date | None
    with_y: bool = True
    with_flag: bool = False


def cut_frame(daily: DataFrame, spec: FrameSpec, holidays: Iterable[date] = ()) -> DataFrame:
    """``[series,] ts, [y,] [is_holiday]`` for one frame spec."""
    rows = slice_days(daily, spec.start, spec.end)
    cols = (["series"] if spec.by_series else []) + [midnight_of("day").alias("ts")]
    if spec.with_y:
        cols.append(F.col("y").cast("long").alias("y"))
    if spec.with_flag:
        cols.append(holiday_flag("day", holidays).alias("is_holiday"))
    return rows.select(*cols)


def frames_long(single: DataFrame, by_series: DataFrame, specs: Sequence[FrameSpec],
                holidays: Iterable[date] = ()) -> DataFrame:
    """All frames in one long table ``frame, series, ts, y, is_holiday`` with
    absent fields NULL."""
    holidays = list(holidays)
    parts = []
    for spec in specs:
        f = cut_frame(by_series if spec.by_series else single, spec, holidays)
        parts.append(f.select(
            F.lit(spec.name).alias("frame"),
            (F.col("series") if spec.by_series else F.lit(None).cast("string")).alias("series"),
            "ts",
            (F.col("y") if spec.with_y else F.lit(None).cast("long")).alias("y"),
            (F.col("is_holiday") if spec.with_flag else F.lit(None).cast("int")).alias("is_holiday")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holiday_day_count(frame: DataFrame) -> DataFrame:
    """(n): rows of a frame flagged as holiday."""
    return frame.where(F.col("is_holiday") == 1).agg(F.count(F.lit(1)).alias("n"))


def calendar_holidays(calendar: DataFrame, code: str) -> DataFrame:
    """(day, holiday_name): one row per holiday day of one calendar. Repeated
    rows of a day collapse into one; the name is the least non-null name."""
    return (calendar.where((F.col("calendar_code") == code) & (F.col("is_holiday") == 1))
                    .groupBy("day").agg(F.min("holiday_name").alias("holiday_name")))


def attach_calendar_flags(daily: DataFrame, calendar: DataFrame, code: str) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` from a work calendar to rollup rows.

    The calendar is first reduced to one row per holiday day, so repeated
    calendar rows never multiply rollup rows. Its size is bounded by the days
    it covers; the join strategy is left to Spark's size estimates."""
    hol = calendar_holidays(calendar, code).withColumn("_hit", F.lit(1))
    joined = daily.join(hol, "day", "left")
    return joined.select(*daily.columns,
                         F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("is_holiday"),
                         "holiday_name")
