"""Words of ticket subjects that become more frequent, as early signs of new issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for all tickets of a month among the counts of its words.
ALL_TICKETS = ""


def subject_word_counts(tickets: DataFrame) -> DataFrame:
    """(month, word, tickets): distinct tickets created in the month whose subject holds the word.

    Words are runs of letters and combining marks in lower case. The word ``ALL_TICKETS`` counts
    every ticket of the month, those without a subject included."""
    words = F.transform(F.regexp_extract_all(F.coalesce("subject", F.lit("")), F.lit(r"([\p{L}\p{M}]+)")), F.lower)
    rows = tickets.where("ticket_id is not null and created_time is not null").select(
        F.trunc("created_time", "month").alias("month"), "ticket_id",
        F.explode(F.array_distinct(F.concat(F.array(F.lit(ALL_TICKETS)), words))).alias("word"))
    return rows.distinct().groupBy("month", "word").agg(F.count("*").alias("tickets"))


def emerging_words(counts: DataFrame, first: date, last: date, top: int = 20) -> DataFrame:
    """The ``top`` words of each month from ``first`` to ``last`` whose share of the tickets rose most
    clearly above that of the 12 months before.

    ``counts`` are the rows of ``subject_word_counts``. The score is the log-likelihood ratio of the
    word having two shares, one before and one now, against a single one."""
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("word").orderBy("number").rangeBetween(-12, -1)
    rows = (counts.withColumn("number", number)
            .withColumn("tickets_before", F.coalesce(F.sum("tickets").over(year_before), F.lit(0)))
            .where(F.col("month").between(F.lit(first), F.lit(last))))
    # One row a month, so it is small whatever the number of tickets.
    totals = rows.where(F.col("word") == ALL_TICKETS).select(
        "month", F.col("tickets").cast("double").alias("total"), F.col("tickets_before").cast("double").alias("total_before"))
    now, before, total, total_before = map(F.col, ("tickets", "tickets_before", "total", "total_before"))
    share = (now + before) / (total + total_before)

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (part(now, total * share) + part(total - now, total * (1 - share))
                 + part(before, total_before * share) + part(total_before - before, total_before * (1 - share)))
    rising = (rows.where(F.col("word") != ALL_TICKETS).join(F.broadcast(totals), "month")
              .where(total_before > 0).where(now / total > before / total_before)
              .withColumn("score", F.round(score, 6)))
    best = Window.partitionBy("month").orderBy(F.desc("score"), "word")
    return (rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("month", "rank", "word", "tickets", "tickets_before", "score"))
