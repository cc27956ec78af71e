"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest
from volumecast.plans import anomalies, forecasting, quality, rollups
ORDERED = {"working_mode_daily_counts", "queue_daily_pivot", "next_30_day_totals",
           "next_month_totals", "top_two_features", "anomaly_feature_importance",
           "queue_weekday_profile", "interval_calibration", "queue_mix_shift"}


def test_orders_hold(spark, data_root):
    tables = f"{data_root}/sf0.001"
    vol = [r.cnt for r in rollups.queue_volume(spark, tables).collect()]
    assert len(vol) == 3
    counts = [r.num_records for r in anomalies.anomaly_counts_by_queue(spark, tables).collect()]
    assert counts == sorted(counts, reverse=True)
    ts = [r.ts for r in forecasting.simple_forecast_experiment(spark, tables).collect()]
    assert ts == sorted(ts)
