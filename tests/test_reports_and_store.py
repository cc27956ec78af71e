"""Prediction-log reports, the log's retry behaviour and the model catalog."""

import datetime as dt

import pytest

from volumecast.operators import reports as rp
from volumecast.sources.store import (ModelCatalog, append_prediction_log, init_prediction_log,
                                      read_latest_run, read_prediction_log)

T = dt.datetime
LOG = "series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double, run_ts timestamp_ntz, model string"


@pytest.fixture()
def log(spark):
    # Prediction-log rows made up for the test.
    return spark.createDataFrame([
        ("A", T(2023, 1, 1), 99.0, None, None, T(2023, 1, 1), "m1"),
        ("A", T(2023, 2, 1), 1.25, None, None, T(2023, 2, 1), "m1"),
        ("A", T(2023, 2, 2), 1.25, None, None, T(2023, 2, 1), "m1"),
        ("Other", T(2023, 2, 1), 2.7, None, None, T(2023, 2, 1), "m1"),
    ], LOG)


def test_latest_run_totals(spark, log):
    got = {r.series: r.next_month_tickets for r in rp.next_month_totals(rp.latest_run(log, "m1")).collect()}
    assert got == {"A": 3, "Other": 3}
    later = log.unionByName(spark.createDataFrame(
        [("A", T(2023, 3, 1), 5.0, None, None, T(2023, 2, 2), "m2")], LOG))
    assert rp.latest_run(later, "m1", "global").count() == 0
    got = {r.series: r.next_month_tickets for r in rp.next_month_totals(rp.latest_run(later, "m1", "model")).collect()}
    assert got == {"A": 3, "Other": 3}
    per_model = {(r.model, r.series): r.next_month_tickets for r in rp.latest_totals_per_model(later).collect()}
    assert per_model == {("m1", "A"): 3, ("m1", "Other"): 3, ("m2", "A"): 5}


def test_all_null_forecasts_total_null(spark):
    df = spark.createDataFrame([("A", T(2023, 1, 1), None, None, None, T(2023, 1, 1), "m")], LOG)
    assert rp.next_month_totals(df).collect()[0].next_month_tickets is None


def test_log_retry_replaces_its_run(spark, log, scratch):
    path = scratch + "/log"
    init_prediction_log(log, path)
    pred = spark.createDataFrame([("A", T(2023, 3, 1), 4.0, 3.0, 5.0)],
                                 "series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double")
    # A model name longer than a path segment may be.
    name = "model." + "x" * 900
    run = T(2023, 3, 1, 0, 0, 0, 123456)
    append_prediction_log(pred, path, name, run)
    append_prediction_log(pred, path, name, run)
    stored = read_prediction_log(spark, path)
    assert stored.count() == 5
    assert stored.where(stored.model == name).collect()[0].run_ts == run
    append_prediction_log(pred, path, name, T(2023, 3, 2))
    assert read_prediction_log(spark, path).count() == 6


def test_catalog_replaces_by_name(spark, scratch):
    cat = ModelCatalog(spark, scratch + "/models")

    def mk(n):
        return spark.createDataFrame(
            [(f"s{i}", 10, dt.date(2021, 1, 1), dt.date(2021, 1, 10)) for i in range(n)],
            "series string, n_rows long, train_start date, train_end date")

    cat.save("m", "forecast", mk(3))
    cat.save("a", "anomaly", mk(1))
    cat.save("m", "forecast", mk(2))
    got = {r.name: (r.kind, r.n_series, r.n_rows) for r in cat.listing().collect()}
    assert got == {"m": ("forecast", 2, 20), "a": ("anomaly", 1, 10)}
    assert cat.load("m").count() == 2


def test_small_report_helpers(spark):
    imp = spark.createDataFrame([("A", 1, "weekday", 0.7), ("A", 2, "trend", 0.2), ("A", 3, "is_holiday", 0.1),
                                 ("B", 1, "trend", 1.0)], "series string, rank int, feature string, score double")
    assert [(r.series, r.rank) for r in rp.top_features(imp).collect()] == [("A", 1), ("A", 2), ("B", 1)]
    assert rp.metrics_for_series(imp, "B").count() == 1
    frame = spark.createDataFrame([("A", T(2022, 11, 30)), ("A", T(2022, 12, 2)), ("B", T(2022, 12, 3))],
                                  "series string, ts timestamp_ntz")
    assert rp.recent_history(frame, dt.date(2022, 12, 1)).count() == 2
    assert rp.recent_history(frame, dt.date(2022, 12, 1), "A").count() == 1
    assert [r.ts for r in rp.preview(frame, 2).collect()] == [T(2022, 11, 30), T(2022, 12, 2)]


def test_latest_run_reads_only_its_own_files(spark, scratch):
    pred = spark.createDataFrame([("a", T(2023, 5, 1), 1.0, None, None)],
                                 "series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double")
    path = scratch + "/log"
    assert read_latest_run(spark, path).isEmpty()
    for model, day in (("m1", 1), ("m2", 3), ("m1", 2)):
        append_prediction_log(pred, path, model, T(2023, 4, day))
    assert [r.model for r in read_latest_run(spark, path).collect()] == ["m2"]
    own = read_latest_run(spark, path, "m1")
    assert [r.run_ts for r in own.collect()] == [T(2023, 4, 2)]
    assert len({f for f in own.inputFiles() if "20230402" in f}) == 1 and read_latest_run(spark, path, "none").isEmpty()
