"""Quality reports, the incremental merge and the distinct-ticket estimate."""

import datetime as dt

from pyspark.sql import functions as F

from volumecast.functions.columns import day_of, queue_bucket
from volumecast.operators import quality as qa
from volumecast.operators import rollup
from volumecast.plans.quality import FileRollup
from volumecast.sources.tables import read_table

T = dt.datetime


def counts(rows):
    return {(r.series, r.day): r.y for r in rows.collect()}


def test_merging_the_same_rows_later_changes_nothing(spark, data_root, scratch):
    t = read_table(spark, f"{data_root}/odd", "ticket_export")
    before = t.where(F.col("loaded_at") < F.lit(T(2023, 6, 1)).cast("timestamp_ntz"))
    store = FileRollup(spark, scratch + "/merge")
    built = counts(store.build(before))
    first = store.merge(t, T(2023, 6, 1), scratch + "/r1")
    whole = counts(rollup.daily_counts_by_series(t))
    assert counts(first) == whole
    assert {(r.series, r.day) for r in first.collect() if r.changed} == {k for k, y in whole.items() if built.get(k) != y}
    for since, report in ((T(2023, 6, 1), "/r2"), (T(2020, 1, 1), "/r3")):  # the same files, then all files
        again = store.merge(t, since, scratch + report)
        assert counts(again) == whole
        assert not again.where("changed").count()
    assert counts(store.build(before)) == built  # a build starts afresh


def test_file_arriving_in_two_parts_counts_once(spark, scratch):
    # Made-up tickets: one file loaded on two days, and another file.
    rows = [(1, "Billing", T(2023, 5, 1, 9), "may.csv", T(2023, 6, 1)), (2, "Billing", T(2023, 5, 1, 10), "may.csv", T(2023, 6, 2)),
            (3, None, None, "april.csv", T(2023, 5, 1)), (None, "Billing", T(2023, 5, 3), "may.csv", T(2023, 6, 2))]
    t = spark.createDataFrame(rows, "ticket_id long, ticket_group string, created_time timestamp_ntz, "
                                    "source_file string, loaded_at timestamp_ntz")
    store = FileRollup(spark, scratch + "/merge")
    store.build(t.where("loaded_at < timestamp_ntz'2023-06-01'"))
    part = store.merge(t.where("loaded_at < timestamp_ntz'2023-06-02'"), T(2023, 6, 1), scratch + "/r1")
    assert counts(part) == {("Other", None): 1, ("Other", dt.date(2023, 5, 1)): 1}
    full = store.merge(t, T(2023, 6, 2), scratch + "/r2")
    assert counts(full) == {("Other", None): 1, ("Other", dt.date(2023, 5, 1)): 2, ("Other", dt.date(2023, 5, 3)): 0}
    assert {r.day for r in full.where("changed").collect()} == {dt.date(2023, 5, 1), dt.date(2023, 5, 3)}


def test_approx_distinct_within_tolerance(spark, data_root):
    t = read_table(spark, f"{data_root}/sf0.01", "ticket_export")
    est = rollup.approx_distinct_by_series_day(t)
    exact = (t.where(F.col("ticket_id").isNotNull())
              .groupBy(queue_bucket("ticket_group").alias("series"), day_of("created_time").alias("day"))
              .agg(F.countDistinct("ticket_id").alias("exact")))
    cond = (est.series == exact.series) & est.day.eqNullSafe(exact.day)  # the NULL day is a group too
    rows = est.join(exact, cond, "full").select("distinct_tickets", "exact").collect()
    assert all(r.distinct_tickets is not None and r.exact is not None for r in rows)
    close = sum(abs(r.distinct_tickets - r.exact) <= max(1, 0.05 * r.exact) for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(abs(r.distinct_tickets - r.exact) <= 0.15 * r.exact + 1 for r in rows)


def test_late_rows_and_duplicates(spark):
    # Export rows made up for the test.
    rows = [
        (1, "Customer Service Queue 1", T(2023, 1, 5), "f_mar", T(2023, 3, 2)),   # before Feb 1: late
        (1, "Customer Service Queue 1", T(2023, 1, 5), "f_mar", T(2023, 3, 2)),   # repeated row
        (2, "Billing", T(2023, 2, 1), "f_mar", T(2023, 3, 2)),                    # not late
        (3, "Billing", None, "f_mar", T(2023, 3, 2)),
        (None, "Billing", T(2022, 1, 1), "f_mar", T(2023, 3, 2)),                 # no id: never late
    ]
    t = spark.createDataFrame(rows, "ticket_id long, ticket_group string, created_time timestamp_ntz, "
                                    "source_file string, loaded_at timestamp_ntz")
    late = qa.late_arrivals(t).collect()[0]
    assert (late.rows, late.late_rows, late.earliest_late_day, late.restated_days) == (4, 2, dt.date(2023, 1, 5), 1)
    dup = qa.duplicate_impact(t).collect()
    assert [(r.series, r.y, r.distinct_tickets, r.extra_rows) for r in dup] == [("Customer Service Queue 1", 2, 1, 1)]
    summary = qa.export_file_summary(t).collect()[0]
    assert (summary.rows, summary.null_ticket_ids, summary.null_created_times, summary.distinct_ticket_ids) == (5, 1, 1, 3)
    rejects = sorted(r.reason for r in qa.export_rejects(t).collect())
    assert rejects == ["missing_created_time", "missing_ticket_id"]


def test_preview_rows_are_whole_day_counts(spark, data_root):
    from volumecast.plans.rollups import build_daily_counts, daily_counts_preview
    tables = f"{data_root}/odd"
    preview = daily_counts_preview(spark, tables).collect()
    full = {r.day: r.y for r in build_daily_counts(spark, tables).collect()}
    assert len(preview) == min(10, len(full))
    assert len({r.day for r in preview}) == len(preview)
    assert all(full[r.day] == r.y for r in preview)


def test_stored_rollup_follows_new_ticket_files(spark, data_root, scratch):
    from volumecast.plans.workspace import TicketWorkspace
    from volumecast.sources.tickets import TICKET_SCHEMA
    tables = scratch + "/tables"
    base = read_table(spark, f"{data_root}/sf0.001", "ticket_export")
    base.write.parquet(f"{tables}/ticket_export.parquet")
    first = TicketWorkspace(spark, tables)
    before = {r.day: r.y for r in first.daily().collect()}
    tag = first.source_tag()
    assert {r.day: r.y for r in TicketWorkspace(spark, tables).daily().collect()} == before
    # A made-up late file with one more ticket for an existing day.
    day = sorted(d for d in before if d is not None)[0]
    extra = spark.createDataFrame([(99, "Billing", T(day.year, day.month, day.day, 12), "late.csv", T(2024, 1, 1))],
                                  "ticket_id long, ticket_group string, created_time timestamp_ntz, "
                                  "source_file string, loaded_at timestamp_ntz")
    cols = [F.col(f.name) if f.name in extra.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in TICKET_SCHEMA.fields]
    extra.select(*cols).write.mode("append").parquet(f"{tables}/ticket_export.parquet")
    second = TicketWorkspace(spark, tables)
    assert second.source_tag() != tag
    after = {r.day: r.y for r in second.daily().collect()}
    assert after[day] == before[day] + 1
