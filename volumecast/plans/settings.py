"""Default parameters of the ticket jobs: periods, model names and the run clock.

Every job takes a ``Settings``; pass your own to move the periods, rename the
models or change the queues.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from volumecast.functions.calendar import COMPANY_HOLIDAYS, NAMED_QUEUES, OTHER_QUEUE


@dataclass(frozen=True)
class Settings:
    named_queues: tuple[str, ...] = NAMED_QUEUES
    other_queue: str = OTHER_QUEUE
    holidays: tuple[date, ...] = COMPANY_HOLIDAYS
    # Period of normal operation.
    working_start: date = date(2021, 1, 1)
    working_end: date = date(2023, 6, 1)
    # Plain single-series model: training and testing share the boundary day.
    train_start: date = date(2021, 1, 1)
    train_end: date = date(2023, 1, 1)
    # Holiday models train on whole years.
    cal_train_end: date = date(2022, 12, 31)
    test_start: date = date(2023, 1, 1)
    test_end: date = date(2023, 6, 1)
    grp_test_end: date = date(2023, 4, 1)
    # Chart window: December training days, then January actuals.
    timeline_after: date = date(2022, 12, 1)
    timeline_start: date = date(2023, 1, 1)
    timeline_end: date = date(2023, 1, 31)
    # Monthly job clock: the last complete day and the run stamp.
    as_of: date = date(2023, 9, 30)
    run_ts: datetime = datetime(2023, 10, 4, 0, 0, 0)
    # Replays.
    replay_first_month: date = date(2021, 1, 1)
    backfill_first_run: date = date(2021, 2, 1)
    merge_cutoff: datetime = datetime(2023, 6, 1, 0, 0, 0)
    horizon: int = 30
    horizon_level: float = 0.9
    score_level: float = 0.95
    backtest_folds: int = 3
    single_series: str = "total"
    company_calendar: str = "US-CORP"
    production_model: str = "support_ops.forecasting.queue_daily_forecast"
    model_names: dict = field(default_factory=lambda: {
        "simple": "tickets_cnt_daily_simple_forecast",
        "holiday": "tickets_cnt_daily_cal_forecast",
        "queue_holiday": "tickets_cnt_daily_group_cal_forecast",
        "queue": "tickets_cnt_daily_group_forecast",
        "anomaly": "tickets_cnt_daily_group_anomaly",
    })

    @property
    def queue_buckets(self) -> tuple[str, ...]:
        return self.named_queues + (self.other_queue,)


DEFAULTS = Settings()
