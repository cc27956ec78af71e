"""Sinks: stored result tables, the model catalog and the prediction log.

All of them are write-once tables (see ``versioned``): a write adds a version
and never deletes earlier files, readers see the latest committed version. A
stored table is read back after writing, which also cuts the plan's lineage:
later steps start from the stored files instead of recomputing the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumecast.sources.versioned import VersionedTable


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return the
    stored rows."""
    dest = VersionedTable(df.sparkSession, path).write(df)
    return df.sparkSession.read.schema(df.schema).parquet(dest)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The latest committed version of a table written by ``save_table``."""
    return VersionedTable(spark, path).read(schema)


# ---------------------------------------------------------------- prediction log

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("series", T.StringType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("forecast", T.DoubleType(), True),
    T.StructField("lower_bound", T.DoubleType(), True),
    T.StructField("upper_bound", T.DoubleType(), True),
    T.StructField("run_ts", T.TimestampNTZType(), True),
    T.StructField("model", T.StringType(), True),
])
LOG_COLUMNS = [f.name for f in PREDICTION_LOG_SCHEMA.fields]


LOG_KEYS = ["model_key", "run_key"]


def _with_log_keys(df: DataFrame) -> DataFrame:
    # Model names can be ~1,000 characters, longer than a path segment may be,
    # so the folder is named by a digest of the name; the name stays a column.
    return (df.withColumn("model_key", F.concat(F.lit("m"), F.sha2(F.col("model"), 256)))
              .withColumn("run_key", F.date_format("run_ts", "yyyyMMdd'T'HHmmss.SSSSSS")))


def write_prediction_log(log: DataFrame, path: str) -> None:
    """Add log rows. A (model, run) written again replaces that run's rows for
    readers; the other runs stay as they were."""
    VersionedTable(log.sparkSession, path, LOG_KEYS, cluster=True).write(
        _with_log_keys(log.select(*LOG_COLUMNS)))


def init_prediction_log(rows: DataFrame, path: str) -> None:
    """Load existing log rows (for example, the history of a log kept elsewhere)
    into the log at ``path``."""
    write_prediction_log(rows, path)


def append_prediction_log(pred: DataFrame, path: str, model: str, run_ts) -> None:
    """Stamp forecasts with the run time and model name and add them to the log.

    Each (model, run) is its own key, so a retry with the same ``run_ts``
    replaces that run's rows instead of adding them twice."""
    stamped = pred.select(
        "series", "ts", "forecast", "lower_bound", "upper_bound",
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.lit(model).alias("model"))
    write_prediction_log(stamped, path)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """The log with its seven columns; the folder layout is not exposed."""
    return _log_columns(VersionedTable(spark, path, LOG_KEYS).read())


def _log_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PREDICTION_LOG_SCHEMA.fields])


def read_latest_run(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """The log rows of the run that was logged last, over all models or of one model.

    The run is found by the folder names, so only its own files are read, however long the
    log is. An empty log, or one without the model, has no rows."""
    table = VersionedTable(spark, path, LOG_KEYS)
    own = None if model is None else "m" + hashlib.sha256(model.encode()).hexdigest()
    runs = [run for key, run in table.key_values() if own in (None, key)]
    if not runs:
        return spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    return _log_columns(table.read(where={"run_key": max(runs)} | ({"model_key": own} if own else {})))


# ---------------------------------------------------------------- model catalog

class ModelCatalog:
    """Named, replaceable models stored as Parquet parameter rows.

    Layout: ``<root>/params`` keyed by model name, with ``importance`` and
    ``metrics`` tables beside it for reports stored with a model. Saving under
    a name makes that the model's current version; other names are untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, part: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{part}", ["name"], cluster=True)

    def save(self, name: str, kind: str, params: DataFrame) -> DataFrame:
        rows = params.withColumn("kind", F.lit(kind)).withColumn("name", F.lit(name))
        dest = self._table("params").write(rows)
        return self.spark.read.schema(rows.schema).parquet(dest).drop("name", "kind")

    def save_many(self, models: dict[str, tuple[str, DataFrame]]) -> None:
        """Save several models (name -> (kind, params)) in one write; each name
        gets its new version, other names are untouched."""
        parts = [p.withColumn("kind", F.lit(kind)).withColumn("name", F.lit(name))
                 for name, (kind, p) in models.items()]
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        self._table("params").write(rows)

    def load(self, name: str) -> DataFrame:
        return self._table("params").read(where={"name": name}).drop("name", "kind")

    def save_report(self, name: str, report: str, rows: DataFrame) -> DataFrame:
        named = rows.withColumn("name", F.lit(name))
        dest = self._table(report).write(named)
        return self.spark.read.schema(named.schema).parquet(dest).drop("name")

    def reports(self, report: str) -> DataFrame:
        """The rows last stored for each model, with its ``name``."""
        return self._table(report).read()

    def report(self, name: str, report: str) -> DataFrame:
        """The rows last stored with ``save_report`` for this model."""
        return self._table(report).read(where={"name": name}).drop("name")

    def listing(self) -> DataFrame:
        """One row per saved model: kind, series fitted, training rows after gap
        filling, and the training range over its series."""
        df = self._table("params").read()
        return (df.groupBy("name")
                  .agg(F.first("kind").alias("kind"),
                       F.count(F.lit(1)).alias("n_series"),
                       F.sum("n_rows").cast("long").alias("n_rows"),
                       F.min("train_start").alias("train_start"),
                       F.max("train_end").alias("train_end")))
