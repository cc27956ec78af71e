"""Which values of a ticket's fields brought more or fewer tickets than usual on given days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USUAL_WEEKS = 8


def value_counts(tickets: DataFrame, days: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``series, day, dimension, value, n``: tickets (series, day, dimensions...) per value of each
    dimension on the listed (series, day). NULL is a value like any other. Other days are left
    out before a ticket is counted once for every dimension; counts are added up before the
    shuffle."""
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return (tickets.join(days, ["series", "day"], "left_semi")
                   .select("series", "day", F.explode(values).alias("v"))
                   .groupBy("series", "day", "v.dimension", "v.value").agg(F.count(F.lit(1)).alias("n")))


def day_drivers(tickets: DataFrame, explained: DataFrame, dimensions: Sequence[str], top: int | None = 5,
                weeks: int = USUAL_WEEKS) -> DataFrame:
    """``series, day, dimension, rank, value, y, usual, excess`` for each explained (series, day).

    ``usual`` is a value's mean count on the same weekday of the preceding ``weeks`` weeks, days
    without it counting 0, and ``excess`` is y minus usual. Values seen on any of these days
    are ranked by the size of their excess, ties by value with NULL first; the ``top`` ones of
    each dimension are returned, or all with None."""
    compared = explained.select("series", F.col("day").alias("explained_day"), F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("back"))
    compared = compared.withColumn("day", F.date_sub("explained_day", 7 * F.col("back")))
    counts = value_counts(tickets, compared.select("series", "day").distinct(), dimensions)
    usual = F.sum(F.when(F.col("back") > 0, F.col("n")).otherwise(0)) / F.lit(float(weeks))
    found = (counts.join(compared, ["series", "day"])
                   .groupBy("series", F.col("explained_day").alias("day"), "dimension", "value")
                   .agg(F.sum(F.when(F.col("back") == 0, F.col("n")).otherwise(0)).alias("y"), usual.alias("usual"))
                   .withColumn("excess", F.col("y") - F.col("usual")))
    # Spark cuts every task's rows to the top ones before the shuffle.
    order = Window.partitionBy("series", "day", "dimension").orderBy(F.desc(F.abs("excess")), F.asc_nulls_first("value"))
    ranked = found.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("series", "day", "dimension", "rank", "value", "y", "usual", "excess")
