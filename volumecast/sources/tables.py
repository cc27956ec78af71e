"""Where a job finds its input tables and keeps what it stores.

Input tables are Parquet folders named ``<name>.parquet`` inside a tables folder.
Stored tables, models and stream progress live in the job workspace, a shared
folder: ``spark.volumecast.workspace`` when set, otherwise a ``volumecast``
folder inside the cluster's ``spark.checkpoint.dir``, otherwise inside the
session's warehouse folder. Each tables folder gets its own subfolder, so runs
over different inputs never read each other's results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from volumecast.sources.store import PREDICTION_LOG_SCHEMA
from volumecast.sources.tickets import TICKET_SCHEMA

WORK_CALENDAR_SCHEMA = T.StructType([
    T.StructField("calendar_code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("is_workday", T.BooleanType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("holiday_name", T.StringType()),
])

# Declared schemas of the input tables: no inference, and timestamps stay
# wall-clock values without a time zone whatever the session settings.
INPUT_SCHEMAS = {
    "ticket_export": TICKET_SCHEMA,
    "forecast_log": PREDICTION_LOG_SCHEMA,
    "work_calendar": WORK_CALENDAR_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """The shared folder for the stored results of jobs over ``tables_dir``."""
    base = _conf(spark, "spark.volumecast.workspace")
    if base is None:
        ckpt = _conf(spark, "spark.checkpoint.dir")
        if ckpt is None:
            ckpt = _conf(spark, "spark.sql.warehouse.dir")
        base = f"{ckpt.rstrip('/')}/volumecast"
    src = tables_dir.rstrip("/")
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    leaf = src.rsplit("/", 1)[-1] or "tables"
    return f"{base.rstrip('/')}/{leaf}-{tag}"
