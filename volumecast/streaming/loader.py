"""Load arriving export files into the ticket table, with a quarantine and a
ledger of loaded files.

Files are taken by a streaming file source, whose checkpoint records every
file it has handed out, so a stopped or repeated run never loads a file twice.
Each micro-batch writes its rows under its own key of the ticket table
(``load_batch=<id>``, see ``versioned``); a batch replayed after a failure
supersedes that key instead of adding rows. Rows are written as they came: nothing is
dropped, trimmed or deduplicated. Rows without a ticket id or creation time
are also copied to the quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volumecast.operators.quality import export_rejects
from volumecast.sources.versioned import VersionedTable
from volumecast.sources.tickets import EXPORT_COLUMNS, TICKET_SCHEMA
from volumecast.streaming.rollups import read_export_stream

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]


class ExportLoader:
    """Paths of one ticket table, its quarantine, its ledger and its progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _t(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self._p(name), ["load_batch"], large=True, key_type="long")

    def run(self, source: str, *, fmt: str = "parquet", max_files_per_trigger: int | None = None,
            once: bool = True) -> StreamingQuery:
        rows = read_export_stream(self.spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
        # Bind by position: the first 53 fields are the export, then the load columns. The text
        # of ids that do not parse goes on to the quarantine.
        bad_id = ["bad_ticket_id"] if "bad_ticket_id" in rows.columns else []
        bound = [c for c in rows.columns if c not in bad_id]
        rows = rows.select(*[F.col(c).alias(n) for c, n in zip(bound, TICKET_COLUMNS)], *bad_id)

        def write(batch: DataFrame, batch_id: int) -> None:
            key = F.lit(batch_id).alias("load_batch")
            dest = self._t("tickets").write(batch.select("*", key))
            # With its schema, as an export with only a header leaves no data files.
            stored = self.spark.read.schema(batch.schema).parquet(dest)
            self._t("quarantine").write(export_rejects(stored).select("*", key))
            ledger = (stored.groupBy("source_file")
                            .agg(F.count(F.lit(1)).alias("rows"),
                                 F.min("loaded_at").alias("loaded_from"),
                                 F.max("loaded_at").alias("loaded_to"))
                            .select("*", key))
            self._t("ledger").write(ledger)

        writer = (rows.writeStream.outputMode("append").foreachBatch(write)
                  .option("checkpointLocation", self._p("progress")))
        writer = writer.trigger(availableNow=True) if once else writer
        return writer.start()

    def tickets(self) -> DataFrame:
        """The ticket table as written, in export column order."""
        return self._t("tickets").read().select(*TICKET_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected rows; none if every export was clean."""
        rejects = export_rejects(self.spark.createDataFrame([], TICKET_SCHEMA))
        return self._t("quarantine").read(rejects.schema).drop("load_batch")

    def ledger(self) -> DataFrame:
        return self._t("ledger").read()


__all__ = ["ExportLoader", "EXPORT_COLUMNS"]
