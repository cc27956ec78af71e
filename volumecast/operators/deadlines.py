"""How likely new tickets miss their deadline, learned from earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the model looks at, all of it known when a ticket is opened.
TRAITS = ("priority", "source", "type", "ticket_group", "product", "category", "requester_type", "state",
          "time_allowed", "weekday", "hour")
#: Size of the hashed trait space; the values of all traits number a few hundred.
HASH_SPACE = 1 << 14


def _traits() -> list[Column]:
    hours = F.timestamp_diff("MINUTE", F.col("created_time"), F.col("due_by_time")) / 60
    derived = {
        # Doubling steps: under 1 hour, 1 to 2, 2 to 4 and so on.
        "time_allowed": F.ceil(F.log2(F.greatest(hours, F.lit(0.5)))),
        "weekday": F.weekday("created_time"),
        "hour": F.hour("created_time"),
    }
    # A missing value is a value of its own.
    return [F.coalesce(derived.get(t, F.col(t)).cast("string"), F.lit("")).alias(t) for t in TRAITS]


def ticket_deadlines(tickets: DataFrame, since: datetime) -> DataFrame:
    """One row per ticket: its traits by its first export, whether it is ``new``, that is, first loaded
    at ``since`` or later, and whether it ``missed`` its deadline.

    Outcomes are those of the last export; for tickets that are not new, of the last one before
    ``since``. A ticket without a deadline, or still open before it, has NULL. Of records loaded at
    the same moment, the latest resolution counts, then the latest deadline."""
    outcome = F.struct("loaded_at", "resolved_time", "due_by_time")
    rows = tickets.where("ticket_id is not null").groupBy("ticket_id").agg(
        F.min(F.struct("loaded_at", *_traits())).alias("first"),
        F.coalesce(F.max(F.when(F.col("loaded_at") < F.lit(since), outcome)), F.max(outcome)).alias("last"))
    due, resolved = F.col("last.due_by_time"), F.col("last.resolved_time")
    missed = F.when(resolved.isNotNull(), resolved > due).when(F.col("last.loaded_at") > due, True)
    return rows.select("ticket_id", (F.col("first.loaded_at") >= F.lit(since)).alias("new"), missed.alias("missed"),
                       *[F.col(f"first.{t}").alias(t) for t in TRAITS])


def miss_probabilities(deadlines: DataFrame) -> DataFrame:
    """(ticket_id, miss_probability, missed) of the new tickets, by logistic regression on the others.

    ``deadlines`` are stored rows of ``ticket_deadlines``; the fit reads them several times. Weights of trait values are drawn towards 0 as by a
    standard normal prior, so that rare values say little and unseen ones nothing. Without any
    earlier tickets every probability is a half."""
    known = deadlines.where("not new and missed is not null").select(*TRAITS, F.col("missed").cast("double").alias("label"))
    # One made-up ticket, half missed and half met, keeps probabilities off 0 and 1 and the fit defined.
    prior = deadlines.sparkSession.range(2).select(*[F.lit(None).cast("string").alias(t) for t in TRAITS], F.col("id").cast("double").alias("label"))
    rows = known.withColumn("weight", F.lit(1.0)).unionByName(prior.withColumn("weight", F.lit(0.5)))
    hasher = FeatureHasher(inputCols=list(TRAITS), outputCol="features", numFeatures=HASH_SPACE)
    model = LogisticRegression(weightCol="weight", regParam=1 / (known.count() + 1), standardization=False).fit(hasher.transform(rows))
    chance = vector_to_array("probability")[1]
    return model.transform(hasher.transform(deadlines.where("new"))).select(
        "ticket_id", F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9)).alias("miss_probability"), "missed")
