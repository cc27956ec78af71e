"""Where intermediate tables of long jobs go: a folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Up to this many keys are sent to all executors to choose rows by them; more are joined by
#: a shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the cluster's `spark.checkpoint.dir`, or under the warehouse
    folder where that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The same rows, written once and read back, so that a lost executor costs no more
    than the step at hand and later steps do not plan the earlier ones again."""
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def choose_rows(spark: SparkSession, docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` that have one of the keys ("left_semi"), or none ("left_anti").
    Null keys are like any other value."""
    keys = cut_lineage(spark, keys.distinct())
    small = keys.count() <= MAX_BROADCAST_KEYS
    same = [docs[c].eqNullSafe(keys[c]) for c in keys.columns]
    return docs.join(keys.hint("broadcast" if small else "merge"), same, how)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that `df` does not use yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
