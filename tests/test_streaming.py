"""Streaming refresh, scoring and loading: restarts resume exactly and late rows
update old days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from volumecast.operators import forecast as fc
from volumecast.operators import rollup
from volumecast.sources.tickets import TICKET_SCHEMA
from volumecast.streaming import rollups as streams
from volumecast.streaming.loader import ExportLoader

T = dt.datetime


def _export(spark, folder, name, rows, loaded_at):
    """Write one made-up export file of ticket rows (id, group, created)."""
    full = [(i, g, c, f"exports/{name}.csv", loaded_at) for i, g, c in rows]
    df = spark.createDataFrame(full, "ticket_id long, ticket_group string, created_time timestamp_ntz, "
                                     "source_file string, loaded_at timestamp_ntz")
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in TICKET_SCHEMA.fields]
    path = os.path.join(folder, name)
    df.select(*cols).coalesce(1).write.parquet(path)
    stamp = loaded_at.timestamp()
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))
    return df.select(*cols)


FILES = [
    ("jan", [(1, "Customer Service Queue 1", T(2023, 1, 2, 9)), (2, "Billing", T(2023, 1, 2, 10)),
             (None, "Billing", T(2023, 1, 3, 11)), (3, None, None)], T(2023, 2, 1, 3)),
    ("feb", [(4, "Customer Service Queue 2", T(2023, 2, 1, 0)), (4, "Customer Service Queue 2", T(2023, 2, 1, 0)),
             (5, "customer service queue 1", T(2023, 2, 2, 23, 59, 59, 999999))], T(2023, 3, 1, 3)),
    # A late file: a ticket for a January day arrives months later.
    ("late", [(6, "Customer Service Queue 1", T(2023, 1, 2, 17))], T(2023, 5, 1, 3)),
]


def _batch_rollup(frames, by_queue=True):
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    if by_queue:
        return {(r.series, r.day): r.y for r in rollup.daily_counts_by_series(allrows).collect()}
    return {r.day: r.y for r in rollup.daily_counts(allrows).collect()}


@pytest.mark.parametrize("by_queue", [True, False])
def test_refresh_resumes_and_counts_late_rows(spark, scratch, by_queue):
    src, target, ck = scratch + "/arrivals", scratch + "/rollup", scratch + "/progress"
    os.makedirs(src)
    frames = [_export(spark, src, *FILES[0])]
    streams.refresh_rollup(spark, src + "/*/", target, ck, by_queue=by_queue).awaitTermination()
    schema = streams.ROLLUP_SCHEMA if by_queue else streams.DAILY_SCHEMA
    first = streams.read_result(spark, target, schema).collect()
    assert len(first) > 0
    # Stop, more files arrive, restart from the same progress folder.
    for spec in FILES[1:]:
        frames.append(_export(spark, src, *spec))
    streams.refresh_rollup(spark, src + "/*/", target, ck, by_queue=by_queue,
                           max_files_per_trigger=1).awaitTermination()
    rows = streams.read_result(spark, target, schema).collect()
    got = {(r.series, r.day): r.y for r in rows} if by_queue else {r.day: r.y for r in rows}
    assert got == _batch_rollup(frames, by_queue)
    jan2 = ("Customer Service Queue 1", dt.date(2023, 1, 2)) if by_queue else dt.date(2023, 1, 2)
    assert got[jan2] == (2 if by_queue else 3)
    # A run with no new files changes nothing.
    streams.refresh_rollup(spark, src + "/*/", target, ck, by_queue=by_queue).awaitTermination()
    again = streams.read_result(spark, target, schema).collect()
    assert len(again) == len(rows)


def test_stream_scores_equal_batch_scores(spark, scratch):
    src = scratch + "/arrivals"
    os.makedirs(src)
    frames = [_export(spark, src, *spec) for spec in FILES]
    hist = spark.createDataFrame(
        [(s, dt.date(2022, 11, 1) + dt.timedelta(days=k), (k * 37) % 5 + (3 if s == "Other" else 1))
         for s in ("Customer Service Queue 1", "Customer Service Queue 2", "Other") for k in range(60)],
        "series string, day date, y long")
    detector = fc.fit_daily(hist, ["series"], dt.date(2022, 12, 31), [dt.date(2022, 12, 26)])
    streams.score_stream(spark, src + "/*/", detector, scratch + "/scores", scratch + "/progress",
                         start=dt.date(2023, 1, 1), end=dt.date(2023, 4, 1),
                         holidays=[dt.date(2023, 1, 2)], max_files_per_trigger=1).awaitTermination()
    got = {(r.series, r.ts): (r.y, r.forecast, r.is_anomaly) for r in
           streams.read_result(spark, scratch + "/scores", streams.SCORE_SCHEMA).collect()}
    allrows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    q = rollup.daily_counts_by_series(allrows).where(F.col("day").between("2023-01-01", "2023-04-01"))
    want = fc.score_anomalies(detector, q.withColumn("h", (F.col("day") == F.lit(dt.date(2023, 1, 2))).cast("int")),
                              ["series"], 0.95, "y", "h").collect()
    assert len(got) == len(want)
    for r in want:
        g = got[(r.series, T(r.day.year, r.day.month, r.day.day))]
        assert g[0] == r.y and g[1] == pytest.approx(r.forecast) and g[2] == r.is_anomaly


def test_loader_keeps_every_row_and_never_loads_twice(spark, scratch):
    src = scratch + "/arrivals"
    os.makedirs(src)
    frames = [_export(spark, src, *FILES[0])]
    loader = ExportLoader(spark, scratch + "/table")
    loader.run(src + "/*/").awaitTermination()
    for spec in FILES[1:]:
        frames.append(_export(spark, src, *spec))
    loader.run(src + "/*/", max_files_per_trigger=1).awaitTermination()
    loader.run(src + "/*/").awaitTermination()  # nothing new: no row written twice
    got = sorted(map(tuple, loader.tickets().select("ticket_id", "ticket_group", "created_time", "source_file").collect()),
                 key=str)
    want = [(i, g, c, f"exports/{n}.csv") for n, rows, _ in FILES for i, g, c in rows]
    assert got == sorted(want, key=str)
    reasons = sorted(r.reason for r in loader.quarantine().collect())
    assert reasons == ["missing_created_time", "missing_ticket_id"]
    assert sorted(r.source_file for r in loader.ledger().collect()) == sorted(f"exports/{n}.csv" for n, _, _ in FILES)


def test_refresh_from_csv_exports(spark, scratch):
    # Made-up export files in the CSV layout, 53 positional fields, one header line.
    src = os.path.join(scratch, "csv")
    os.makedirs(src)

    def line(tid, group, created):
        fields = [tid, "subject, with comma", "Open", "", "", "", "", group, created] + [""] * 44
        return ",".join(f'"{f}"' if "," in f else f for f in fields)

    files = {"a.csv": [line("1", "Customer Service Queue 1", "2023-01-02 09:00:00"),
                       line("2", "Billing", "2023-01-02 10:00:00")],
             "b.csv": [line("3", "Customer Service Queue 1", "2023-01-02 11:00:00"),
                       line("", "Billing", "2023-01-03 08:00:00")]}
    for i, (name, rows) in enumerate(files.items()):
        path = os.path.join(src, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(",".join(f"col{k}" for k in range(53)) + "\n" + "\n".join(rows) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    streams.refresh_rollup(spark, src, scratch + "/rollup", scratch + "/progress", fmt="csv",
                           max_files_per_trigger=1).awaitTermination()
    got = {(r.series, r.day): r.y for r in streams.read_result(spark, scratch + "/rollup", streams.ROLLUP_SCHEMA).collect()}
    assert got == {("Customer Service Queue 1", dt.date(2023, 1, 2)): 2, ("Other", dt.date(2023, 1, 2)): 1,
                   ("Other", dt.date(2023, 1, 3)): 0}


def test_loader_reads_csv_exports_by_position(spark, scratch):
    # A made-up CSV export with a header unlike the schema and one row lacking an id.
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    rows = [["7", "Printer", "Open", "", "", "", "", "Billing", "2023-01-05 10:00:00"] + [""] * 44,
            ["", "No id", "Open", "", "", "", "", "Billing", "2023-01-05 11:00:00"] + [""] * 44]
    with open(os.path.join(src, "tickets_2023_01.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(f"Field {i}" for i in range(53)) + "\n" + "\n".join(",".join(r) for r in rows) + "\n")
    loader = ExportLoader(spark, scratch + "/table")
    loader.run(src, fmt="csv").awaitTermination()
    got = loader.tickets().collect()
    assert sorted((r.ticket_id or 0, r.subject) for r in got) == [(0, "No id"), (7, "Printer")]
    assert all(r.source_file.endswith("tickets_2023_01.csv") and r.loaded_at is not None for r in got)
    assert [r.reason for r in loader.quarantine().collect()] == ["missing_ticket_id"]
    loader.run(src, fmt="csv").awaitTermination()
    assert loader.tickets().count() == 2
