"""Streaming jobs that follow the export folder as files arrive.

Each job reads new export files only (the checkpoint records which files were
taken), keeps one aggregate state row per (series, day), and after every
micro-batch rewrites its full result table. Late rows for old days simply
update those days' state rows, so no watermark is used: a watermark would drop
exactly the late tickets the rollup must count, and the state stays bounded by
series x days. Each batch stores a new version of the whole result (see
``versioned``), so a batch replayed after a failure stores the same table
again and readers always see a complete one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volumecast.functions.calendar import NAMED_QUEUES, OTHER_QUEUE
from volumecast.functions.columns import day_of, holiday_flag, midnight_of, queue_bucket
from volumecast.operators import forecast as fc
from volumecast.sources.versioned import VersionedTable
from volumecast.sources.tickets import EXPORT_CSV_OPTIONS, RAW_EXPORT_SCHEMA, TICKET_SCHEMA, type_tickets


def read_export_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The arriving export files as a stream of ticket rows.

    ``fmt="parquet"``: files already hold the ticket table's columns, in order.
    ``fmt="csv"``: export files read by position; ``source_file`` is the file's
    path. Files are taken oldest first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(TICKET_SCHEMA).parquet(source)
    if fmt == "csv":
        raw = (reader.schema(RAW_EXPORT_SCHEMA).options(**EXPORT_CSV_OPTIONS)
               .csv(source).withColumn("source_file", F.input_file_name()))
        return type_tickets(raw).withColumn("loaded_at", F.localtimestamp())
    raise ValueError(f"unknown export format {fmt!r}")


def _run(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
         mode: str = "complete", once: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def refresh_rollup(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                   by_queue: bool = True, keep=NAMED_QUEUES, other: str = OTHER_QUEUE,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None,
                   once: bool = True) -> StreamingQuery:
    """Keep the daily count rollup at ``target`` current as files arrive.

    ``by_queue`` gives (series, day, y) per queue bucket, else (day, y). With
    ``once`` the job takes every file present and stops (schedule it); without
    it, it keeps running. Restarting with the same checkpoint resumes exactly
    where it stopped: no file is counted twice or skipped."""
    rows = read_export_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    keys = [queue_bucket("ticket_group", keep, other).alias("series")] if by_queue else []
    counts = (rows.select(*keys, day_of("created_time").alias("day"), "ticket_id")
                  .groupBy(*(["series"] if by_queue else []), "day")
                  .agg(F.count("ticket_id").alias("y")))

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(spark, target).write(batch)

    return _run(counts, checkpoint, write, once=once)


def score_stream(spark: SparkSession, source: str, detector: DataFrame, target: str, checkpoint: str, *,
                 start: date, end: date, holidays=(), level: float = 0.95,
                 keep=NAMED_QUEUES, other: str = OTHER_QUEUE, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Score the per-queue counts of [start, end] against a fixed detector as files
    arrive. A late row changes its day's count, and the day is scored again;
    after each batch the full score table at ``target`` is rewritten."""
    rows = read_export_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    counts = (rows.select(queue_bucket("ticket_group", keep, other).alias("series"),
                          day_of("created_time").alias("day"), "ticket_id")
                  .where(F.col("day").between(F.lit(start), F.lit(end)))
                  .groupBy("series", "day").agg(F.count("ticket_id").alias("y")))
    holidays = list(holidays)

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = fc.score_anomalies(
            detector, batch.withColumn("h", holiday_flag("day", holidays)), ["series"], level, "y", "h")
        out = scored.select("series", midnight_of("day").alias("ts"), F.col("y").cast("double").alias("y"),
                            "forecast", "lower_bound", "upper_bound", "is_anomaly", "z_score")
        VersionedTable(spark, target).write(out)

    return _run(counts, checkpoint, write, once=once)


def read_result(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The table a streaming job last wrote."""
    return VersionedTable(spark, target).read(schema)


ROLLUP_SCHEMA = "series string, day date, y bigint"
DAILY_SCHEMA = "day date, y bigint"
SCORE_SCHEMA = ("series string, ts timestamp_ntz, y double, forecast double, lower_bound double, "
                "upper_bound double, is_anomaly boolean, z_score double")
