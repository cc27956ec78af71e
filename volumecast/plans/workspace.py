"""A job's view of its inputs and stored results.

The ticket table is scanned into the finest rollup the jobs need,
(ticket_group, day) with the id count and the row count. It is stored, and the
per-queue and total rollups are derived from the stored rows, which are
bounded by groups x days however many tickets there are.

Stored rollups are reused across jobs. Each is stored under a tag of the
ticket table's files (path, size and modification time), so a rollup is
rebuilt exactly when files were added, removed or rewritten, and jobs over an
unchanged table read the small rollup instead of rescanning tickets. The tag
is computed by a small job over the file inventory (no ticket data is read),
so its cost follows the number of files, not their contents, and the file list
never travels to the Python driver.
A rollup counts as stored once its write has committed; see ``versioned``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.functions.columns import day_of, queue_bucket
from volumecast.operators.backlog import ticket_lifetimes
from volumecast.operators.subjects import subject_word_counts
from volumecast.plans.settings import DEFAULTS, Settings
from volumecast.sources.store import ModelCatalog, read_stored, save_table
from volumecast.sources.tables import read_table, table_path, workspace
from volumecast.sources.versioned import VersionedTable


#: Part of a stored rollup's name; raise it when tickets are counted differently.
COUNTING_RULES = 2


class TicketWorkspace:
    def __init__(self, spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                 reuse: bool = True, store: bool = True):
        """``reuse`` takes stored rollups of the same ticket files, ``store`` keeps new ones."""
        self.spark = spark
        self.reuse = reuse
        self.store = store
        self.tables_dir = tables_dir
        self.settings = settings
        self.root = workspace(spark, tables_dir)
        self._memo: dict[str, DataFrame] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def tickets(self) -> DataFrame:
        return self.table("ticket_export")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the stored result table ``name`` and return its stored rows."""
        return save_table(df, self.path("results", name))

    def saved(self, name: str) -> DataFrame:
        """The result table last stored under ``name``, by this or an earlier session;
        model frames are named ``frames/<frame>``."""
        return read_stored(self.spark, self.path("results", name))

    def catalog(self) -> ModelCatalog:
        return ModelCatalog(self.spark, self.path("models"))

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def source_tag(self) -> str:
        """Tag of the ticket table's current files: their count and an
        order-independent hash of (path, size, modification time)."""
        if "tag" not in self._memo:
            inventory = (self.spark.read.format("binaryFile")
                         .load(table_path(self.tables_dir, "ticket_export"))
                         .select("path", "length", "modificationTime"))
            row = inventory.agg(
                F.count(F.lit(1)).alias("files"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
            self._memo["tag"] = f"{row['files']}-{(row['digest'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
        return self._memo["tag"]

    def _rollup(self, name: str, build) -> DataFrame:
        path = self.path("rollups", f"{name}-{COUNTING_RULES}-{self.source_tag()}")
        stored = VersionedTable(self.spark, path).latest() if self.reuse else None
        if stored is not None:
            return self.spark.read.parquet(stored)
        return save_table(build(), path) if self.store else build()

    # ---- rollups

    def group_daily(self) -> DataFrame:
        """(ticket_group, day, y, rows), stored. y counts rows with an id."""
        def build():
            t = self.tickets()
            return (t.select("ticket_group", day_of("created_time").alias("day"), "ticket_id")
                     .groupBy("ticket_group", "day")
                     .agg(F.count("ticket_id").alias("y"), F.count(F.lit(1)).alias("rows")))
        return self._once("group", lambda: self._rollup("group_daily", build))

    def group_hourly(self) -> DataFrame:
        """(ticket_group, hour, y), stored: distinct tickets per raw group and clock hour, which
        is numbered from 1970-01-01 00:00. Rows without a group, time or id are left out."""
        def build():
            hour = F.unix_date(day_of("created_time")) * 24 + F.hour("created_time")
            return (self.tickets().select("ticket_group", hour.alias("hour"), "ticket_id").dropna().distinct()
                    .groupBy("ticket_group", "hour").agg(F.count("*").alias("y")))
        return self._once("hourly", lambda: self._rollup("group_hourly", build))

    def lifetimes(self) -> DataFrame:
        """Tickets per raw group by their days of creation, resolution and last export, stored."""
        return self._once("lifetimes", lambda: self._rollup("ticket_lifetimes", lambda: ticket_lifetimes(self.tickets())))

    def subject_words(self) -> DataFrame:
        """Tickets per month of creation and word of their subjects, stored."""
        return self._once("words", lambda: self._rollup("subject_words", lambda: subject_word_counts(self.tickets())))

    def queue_daily(self) -> DataFrame:
        """(series, day, y) per queue bucket, stored."""
        s = self.settings

        def build():
            g = self.group_daily()
            return (g.groupBy(queue_bucket("ticket_group", s.named_queues, s.other_queue).alias("series"), "day")
                     .agg(F.sum("y").cast("long").alias("y")))
        key = "queue_daily-" + hashlib.sha1(repr((s.named_queues, s.other_queue)).encode()).hexdigest()
        return self._once("queue", lambda: self._rollup(key, build))

    def daily(self) -> DataFrame:
        """(day, y) over all tickets, stored."""
        def build():
            return self.group_daily().groupBy("day").agg(F.sum("y").cast("long").alias("y"))
        return self._once("daily", lambda: self._rollup("daily", build))

    def single_series(self) -> DataFrame:
        """The total rollup with a constant series key, for the single-series models."""
        return self.daily().select(F.lit(self.settings.single_series).alias("series"), "day", "y")
