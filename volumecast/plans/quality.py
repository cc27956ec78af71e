"""Data-quality jobs over the ticket table and the incremental rollup merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volumecast.functions.columns import day_of, queue_bucket
from volumecast.operators import quality as qa
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.plans.workspace import TicketWorkspace
from volumecast.sources.store import read_stored, save_table
from volumecast.sources.versioned import VersionedTable, new_version


def export_rejects(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows that cannot be counted or dated, with the reason."""
    return qa.export_rejects(TicketWorkspace(spark, tables_dir, settings).tickets())


def export_file_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Validation report per export file."""
    return qa.export_file_summary(TicketWorkspace(spark, tables_dir, settings).tickets())


def late_arrival_restatements(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per export file: late rows and the queue-days they restated."""
    s = settings
    return qa.late_arrivals(TicketWorkspace(spark, tables_dir, s).tickets(), s.named_queues, s.other_queue)


def duplicate_ticket_impact(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Queue-days where repeated exports inflate the count."""
    s = settings
    return qa.duplicate_impact(TicketWorkspace(spark, tables_dir, s).tickets(), s.named_queues, s.other_queue)


# ------------------------------------------------------------------ rollup merge

ROLLUP_SCHEMA = "series string, day date, y bigint"
FILE_COUNTS_SCHEMA = "source_file string, series string, day date, y bigint, revision string"

class FileRollup:
    """A per-queue daily rollup kept as the counts of each export file.

    A merge takes the files that brought new rows, counts all of their rows loaded so
    far and stores these counts as the files' newest revision. Only the newest revision
    of a file counts, so merging the same rows again, at any time, changes nothing, and a
    file that arrives in parts is counted once. The stored rollup is written from the
    counts; tickets of other files are not counted again.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark, self.root, self.settings = spark, root.rstrip("/"), settings
        self._base = VersionedTable(spark, f"{self.root}/base")
        self._merged = VersionedTable(spark, f"{self.root}/merged")

    @property
    def rollup_path(self) -> str:
        return f"{self.root}/rollup"

    def _counts(self, tickets: DataFrame) -> DataFrame:
        s = self.settings
        return (tickets.select("source_file",
                               queue_bucket("ticket_group", s.named_queues, s.other_queue).alias("series"),
                               day_of("created_time").alias("day"), "ticket_id")
                       .groupBy("source_file", "series", "day")
                       .agg(F.count("ticket_id").alias("y"))
                       .withColumn("revision", F.lit(new_version())))

    def rollup(self) -> DataFrame:
        """Counts per queue and day, from the newest revision of each file since the last build."""
        base = self._base.latest()
        if base is None:
            raise FileNotFoundError(f"no rollup was built at {self.root}")
        built = base.rsplit("=", 1)[1]
        later = [v for v in self._merged.versions() if v.rsplit("=", 1)[1] > built]
        counts = self.spark.read.schema(FILE_COUNTS_SCHEMA).parquet(base, *later)
        newest = F.max("revision").over(Window.partitionBy("source_file"))
        return (counts.withColumn("newest", newest).where("revision = newest")
                .groupBy("series", "day").agg(F.sum("y").cast("long").alias("y")))

    def build(self, tickets: DataFrame) -> DataFrame:
        """Start the rollup afresh from ``tickets``; earlier merges no longer count."""
        self._base.write(self._counts(tickets))
        return save_table(self.rollup(), self.rollup_path)

    def merge(self, tickets: DataFrame, since: datetime, report_path: str) -> DataFrame:
        """Merge the files with rows loaded at ``since`` or later. ``tickets`` holds all
        rows of these files, earlier ones too. Returns the merged rollup with a ``changed``
        flag (new pair or different count) and updates the stored rollup."""
        before = read_stored(self.spark, self.rollup_path, ROLLUP_SCHEMA).select(
            "series", "day", F.col("y").alias("_before"))
        new = (tickets.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
               .select(F.col("source_file").alias("_file")).distinct())
        self._merged.write(self._counts(
            tickets.join(new, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi")))
        after = self.rollup()
        cond = after["series"].eqNullSafe(before["series"]) & after["day"].eqNullSafe(before["day"])
        report = (after.join(before, cond, "left")
                  .select(after["series"], after["day"], after["y"],
                          (F.col("_before").isNull() | (F.col("_before") != after["y"])).alias("changed")))
        report = save_table(report, report_path)
        save_table(report.select("series", "day", "y"), self.rollup_path)
        return report


def merge_export_into_rollup(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the per-queue rollup from rows loaded before the cutoff, merge the files
    loaded since, and report which queue-days changed."""
    s = settings
    ws = TicketWorkspace(spark, tables_dir, s)
    t = ws.tickets()
    store = FileRollup(spark, ws.path("merge", "queue_daily"), s)
    store.build(t.where(F.col("loaded_at") < F.lit(s.merge_cutoff).cast("timestamp_ntz")))
    return store.merge(t, s.merge_cutoff, ws.path("results", "merge_report"))
