"""Views over scored rows of the anomaly detector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anomaly_rows(scored: DataFrame, series: str) -> DataFrame:
    """Flagged rows of one series, unchanged."""
    return scored.where(F.col("is_anomaly") & (F.col("series") == series))


def anomaly_counts(scored: DataFrame) -> DataFrame:
    """(series, is_anomaly, num_records): flagged rows per series, most first.
    Series without a flagged row are absent."""
    return (scored.where(F.col("is_anomaly"))
                  .groupBy("series", "is_anomaly")
                  .agg(F.count(F.lit(1)).alias("num_records"))
                  .orderBy(F.desc("num_records"), "series"))


def anomaly_overlay(frame: DataFrame, scored: DataFrame, series: str, marker: int = 200) -> DataFrame:
    """Chart rows for one series: actual y from the frame, the forecast, and
    ``marker`` on flagged days (0 otherwise)."""
    f = frame.where(F.col("series") == series).select("series", "ts", F.col("y").alias("_y"))
    s = scored.where(F.col("series") == series).select("series", "ts", "forecast", "is_anomaly")
    return (f.join(s, ["series", "ts"], "inner")
             .select("ts", F.col("_y").alias("y"), "forecast",
                     F.when(F.col("is_anomaly"), F.lit(marker)).otherwise(F.lit(0)).alias("marker")))
