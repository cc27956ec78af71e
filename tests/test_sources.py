"""The positional CSV scan of ticket exports."""

import os

import pytest
from volumecast.sources.tickets import EXPORT_COLUMNS, scan_ticket_csv, type_tickets


def _row(values):
    return ",".join(values)


@pytest.fixture()
def export_dir(scratch):
    # Made-up export rows for the test, including deliberately malformed ones.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    header = _row([f"Header {i}" for i in range(53)])  # names unlike the schema
    full = ["11", '"Printer, ""urgent"" issue\nsecond line"', "Open"] + [""] * 4 + \
        ["Customer Service Queue 1", "2023-01-02 08:00:00"] + [""] * 44
    short = ["12", "short row", "Open", "", "", "", "", "Billing", "2023-01-03 09:15:00.123456"]
    long = ["13", "long row"] + [""] * 5 + ["Billing", "2023-01-04 10:00:00"] + [""] * 44 + ["extra", "more"]
    bad = ["not-a-number", "bad id"] + [""] * 5 + ["Billing", "yesterday"] + [""] * 44
    with open(os.path.join(folder, "tickets_2023_01.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([header, _row(full), _row(short), _row(long), _row(bad)]) + "\n")
    return folder


def test_positional_scan(spark, export_dir):
    raw = scan_ticket_csv(spark, export_dir)
    typed = type_tickets(raw)
    assert typed.columns[:53] == list(EXPORT_COLUMNS)
    rows = {r.subject: r for r in typed.collect()}
    assert len(rows) == 4
    quoted = rows['Printer, "urgent" issue\nsecond line']
    assert quoted.ticket_id == 11 and quoted.ticket_group == "Customer Service Queue 1"
    assert str(quoted.created_time) == "2023-01-02 08:00:00"
    assert rows["short row"].created_time.microsecond == 123456
    assert rows["short row"].contact_id2 is None
    assert rows["long row"].ticket_id == 13 and rows["long row"].contact_id2 is None
    lenient = rows["bad id"]
    assert lenient.ticket_id is None and lenient.created_time is None
    assert {r.bad_ticket_id for r in rows.values()} == {None, "not-a-number"}
    assert all(r.source_file.endswith("tickets_2023_01.csv") for r in rows.values())


def test_strict_mode_rejects_bad_values(spark, export_dir):
    typed = type_tickets(scan_ticket_csv(spark, export_dir), strict=True)
    with pytest.raises(Exception):
        typed.collect()


def test_strict_mode_does_not_depend_on_ansi(spark, export_dir):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        typed = type_tickets(scan_ticket_csv(spark, export_dir), strict=True)
        with pytest.raises(Exception, match="unparsable"):
            typed.collect()
        lenient = type_tickets(scan_ticket_csv(spark, export_dir))
        assert lenient.where("ticket_id is null").count() == 1
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_times_keep_wall_clock_across_time_zones(spark, scratch):
    # A made-up export row at a local time that does not exist on a DST change day.
    folder = os.path.join(scratch, "dst")
    os.makedirs(folder)
    fields = ["1", "s", "Open", "", "", "", "", "Billing", "2023-03-12 02:30:00"] + [""] * 44
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(f"h{i}" for i in range(53)) + "\n" + ",".join(fields) + "\n")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = type_tickets(scan_ticket_csv(spark, folder)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.created_time) == "2023-03-12 02:30:00"
