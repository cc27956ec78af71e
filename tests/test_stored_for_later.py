"""Frames and reports that later jobs read by name, and the forecast by agent."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from volumecast.plans import forecasting, monthly, rollups
from volumecast.plans.workspace import TicketWorkspace
from volumecast.sources.store import ModelCatalog
from volumecast.sources.tables import read_table


def test_frames_are_read_in_another_session(spark, data_root):
    tables = f"{data_root}/sf0.001"
    long = rollups.publish_model_frames(spark, tables)
    rows = {r.frame: r.n for r in long.groupBy("frame").agg(F.count("*").alias("n")).collect()}
    later = spark.newSession()
    later.conf.set("spark.volumecast.workspace", spark.conf.get("spark.volumecast.workspace"))
    assert len(rows) == 10
    for name, n in rows.items():
        assert TicketWorkspace(later, tables).saved(f"frames/{name}").count() == n


def test_report_is_read_back_by_model_name(spark, scratch):
    catalog = ModelCatalog(spark, scratch + "/models")
    for name, value in (("007", 1.0), ("other", 2.0), ("007", 3.0)):
        catalog.save_report(name, "metrics", spark.createDataFrame([("MAE", value)], "metric string, value double"))
    assert [tuple(r) for r in catalog.report("007", "metrics").collect()] == [("MAE", 3.0)]


def test_agent_forecast_is_least_squares(spark, data_root):
    tables, end = f"{data_root}/sf0.001", dt.date(2023, 9, 30)
    t = (read_table(spark, tables, "ticket_export").where(F.col("created_time") < "2023-10-01")
         .withColumn("queue", F.when(F.col("ticket_group").isin("Customer Service Queue 1", "Customer Service Queue 2"),
                                     F.col("ticket_group")).otherwise("Other")))
    series: dict = {}
    for r in t.select("queue", "agent", F.to_date("created_time").alias("day"), "ticket_id").collect():
        days = series.setdefault((r.queue, r.agent), {})
        days[r.day] = days.get(r.day, 0) + (r.ticket_id is not None)
    got: dict = {}
    for r in forecasting.agent_load_forecast(spark, tables).collect():
        got.setdefault((r.queue, r.agent), {})[r.ts.date()] = (r.forecast, r.lower_bound, r.upper_bound)
    assert got.keys() == series.keys() and (("Other", None) in got)
    checked = 0
    for key, days in series.items():
        first = min(days)
        n = (end - first).days + 1
        assert len(got[key]) == 30
        if n < 30:
            continue
        weekdays = np.array([(first + dt.timedelta(days=i)).weekday() for i in range(n + 30)])
        x = np.column_stack([np.eye(7)[weekdays], np.arange(n + 30)])
        y = np.array([days.get(first + dt.timedelta(days=i), 0) for i in range(n)], float)
        beta, *_ = np.linalg.lstsq(x[:n], y, rcond=None)
        sigma = np.sqrt(((y - x[:n] @ beta) ** 2).sum() / (n - 8))
        at = x[n]
        half = 1.6448536269514722 * sigma * np.sqrt(1 + at @ np.linalg.inv(x[:n].T @ x[:n]) @ at)
        assert got[key][end + dt.timedelta(days=1)] == pytest.approx((at @ beta, at @ beta - half, at @ beta + half), abs=1e-6)
        checked += 1
    assert checked > 10


def test_saved_reports_equal_the_jobs_own(spark, data_root):
    tables, names = f"{data_root}/sf0.001", monthly.DEFAULTS.model_names
    monthly.saved_reports_lookup(spark, tables)
    rows = monthly.saved_reports_lookup(spark, tables).collect()
    got = {(r.name, r.report, r.series, r.item): r.value for r in rows}
    assert len(got) == len(rows)  # storing again replaces
    want: dict = {}
    for r in forecasting.single_series_feature_importance(spark, tables).collect():
        want[names[r.model], "importance", None, r.feature] = r.score
    for r in forecasting.single_series_backtest_metrics(spark, tables).collect():
        want[names[r.model], "metrics", None, r.metric] = r.value
    for name in (names["queue_holiday"], names["anomaly"]):
        for r in forecasting.forecast_feature_importance(spark, tables).collect():
            want[name, "importance", r.series, r.feature] = r.score
        for r in forecasting.forecast_backtest_metrics(spark, tables).collect():
            want[name, "metrics", r.series, r.metric] = r.value
    for r in forecasting.next_30_day_totals(spark, tables).collect():
        want[names["queue"], "totals", r.series, "next_month_tickets"] = r.next_month_tickets
    assert got == pytest.approx(want)
