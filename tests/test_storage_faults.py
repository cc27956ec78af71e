"""Storage cases that once gave stale, missing or failing results."""

from datetime import datetime

from volumecast.plans import forecasting, rollups
from volumecast.sources.tickets import TICKET_SCHEMA
from volumecast.sources.versioned import VersionedTable
from volumecast.streaming.loader import ExportLoader


def made_up_tickets(spark, n):
    row = {"ticket_id": 1, "ticket_group": "A", "created_time": datetime(2022, 3, 1, 9), "source_file": "f", "loaded_at": datetime(2022, 4, 1)}
    return spark.createDataFrame([tuple(row.get(f.name) for f in TICKET_SCHEMA.fields)] * n, TICKET_SCHEMA)


def test_rollup_counts_files_of_any_name(spark, scratch):
    folder = f"{scratch}/tables/ticket_export.parquet"
    made_up_tickets(spark, 1).coalesce(1).write.parquet(folder)
    total = rollups.all_groups_daily_counts(spark, f"{scratch}/tables")
    assert total.first()["y"] == 1
    made_up_tickets(spark, 1).coalesce(1).write.parquet(f"{scratch}/more")
    part = next(p for p in spark.read.parquet(f"{scratch}/more").inputFiles())
    with open(part.removeprefix("file://"), "rb") as source, open(f"{folder}/000000_0", "wb") as target:
        target.write(source.read())
    assert rollups.all_groups_daily_counts(spark, f"{scratch}/tables").first()["y"] == 2


def test_next_month_totals_write_nothing(spark, data_root, scratch):
    before = spark.conf.get("spark.volumecast.workspace")
    spark.conf.set("spark.volumecast.workspace", f"{scratch}/untouched")
    try:
        assert forecasting.next_30_day_totals(spark, f"{data_root}/sf0.001").count()
    finally:
        spark.conf.set("spark.volumecast.workspace", before)
    jvm = spark.sparkContext._jvm
    assert not jvm.java.io.File(f"{scratch}/untouched").exists()


def test_keys_that_look_like_numbers_stay_text(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/models", ["name"])
    table.write(spark.createDataFrame([("007", 1)], "name string, x int"))
    assert [tuple(r) for r in table.read(where={"name": "007"}).select("name", "x").collect()] == [("007", 1)]


def test_loader_survives_an_empty_export_and_clean_ones(spark, scratch):
    loader = ExportLoader(spark, f"{scratch}/loaded")
    made_up_tickets(spark, 0).coalesce(1).write.parquet(f"{scratch}/exports/a")
    loader.run(f"{scratch}/exports/*/").awaitTermination()
    made_up_tickets(spark, 2).coalesce(1).write.parquet(f"{scratch}/exports/b")
    loader.run(f"{scratch}/exports/*/").awaitTermination()
    assert loader.tickets().count() == 2
    assert loader.quarantine().count() == 0
