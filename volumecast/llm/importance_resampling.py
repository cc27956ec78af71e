"""Draw the documents that resemble a target text collection most, with the right chances.

Every word run falls into a bucket. The log ratio of a bucket's shares in the target and in
the documents is its gain; a document's weight is its mean gain. Adding Gumbel noise to the
weights and taking the highest sums draws without replacement, in proportion to the weights'
exponentials. The order comes from a distributed radix sort."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volumecast.llm.storage import cut_lineage
from volumecast.llm.words import NOT_ALPHANUMERIC, lower_ascii, split_words, text_slices

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
#: One pass of the sort orders by so many bits; rows are counted in blocks of so many.
DIGIT_BITS, BLOCK_ROWS = 8, 1 << 14


def word_buckets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of a slice, and the row that holds it. Each distinct word is
    hashed once."""
    data = lower_ascii(data)
    words = split_words(data, at, NOT_ALPHANUMERIC)
    _, sample, word = np.unique(words.hash, return_index=True, return_inverse=True)
    raw = data.tobytes()
    buckets = np.fromiter((crc32(raw[a:b]) % BUCKETS for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist())), np.int64)
    return buckets[word], words.text_of_word()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, data, at in text_slices(batches):
            counts += np.bincount(word_buckets(data, at)[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares, in whole numbers."""
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features and weight of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            bucket, row = word_buckets(data, at)
            n, total = np.bincount(row, minlength=len(at) - 1), np.zeros(len(at) - 1, np.int64)
            np.add.at(total, row, gains[bucket])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             names=["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the seed and the document alone, in thousandths."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def radix_sort(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with `rank`, from 1 on, in the order of the keys, which are whole numbers read
    without a sign; the last key decides first ties of the others. Rows with equal keys follow
    each other in any order.

    Least significant digit first: every pass counts the digits of each block of rows, adds the
    counts up to the place where a block's rows with a digit begin, and moves them there without
    changing their order. A block has a bounded number of rows, whatever their digits are. Digits
    that all rows share need no pass."""
    n, *varying = rows.agg(F.count("*"), *(F.bit_or(k).bitwiseXOR(F.bit_and(k)) for k in keys)).first()
    blocks = max(1, -(-n // BLOCK_ROWS))
    digits = [F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
              for key, bits in reversed(list(zip(keys, varying)))
              for shift in range(0, 64, DIGIT_BITS) if ((bits or 0) >> shift) & ((1 << DIGIT_BITS) - 1)]
    # Before the first pass the rows have no order; any will do.
    rows = rows.withColumn("rank", F.pmod(F.xxhash64(*keys), F.lit(blocks)) * BLOCK_ROWS + 1)
    for digit in digits or [F.lit(0)]:
        rows = cut_lineage(spark, rows.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_ROWS)).withColumn("digit", digit))
        counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
        # At most 2 ** DIGIT_BITS rows: one for each digit.
        totals = counts.groupBy("digit").agg(F.sum("n").alias("all"))
        before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        inside = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
                   .join(totals.select("digit", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before")), "digit")
                   .select("digit", "block", (F.col("before") + F.col("inside")).alias("offset")))
        order = Window.partitionBy("block", "digit").orderBy("rank", *keys)
        rows = (rows.repartition("block").withColumn("place", F.row_number().over(order)).join(offsets, ["block", "digit"])
                .withColumn("rank", F.col("offset") + F.col("place")).drop("block", "digit", "offset", "place"))
    return rows


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_features, weight, score and, for the drawn ones, rank.

    Of the documents with at least `min_words` words, `percent` in a hundred are drawn. Null and
    empty texts have no words and weight 0. Repeated rows are drawn like any others. Without
    target texts all gains come from the documents alone. Other columns are left out."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = cut_lineage(spark, scored)
    enough = F.col("n_features") >= min_words
    n, top = scored.where(enough).agg(F.count("*"), F.max("score")).first()
    # A sign bit turned over puts negative numbers first; a null doc_id comes before all others.
    lowest = F.lit(-(1 << 63)).cast("long")
    keyed = scored.where(enough).select("*", (F.lit(top or 0) - F.col("score")).alias("by_score"),
                                        F.coalesce(F.col("doc_id").bitwiseXOR(lowest), F.lit(0)).alias("by_id"))
    ranked = radix_sort(spark, keyed, ["by_score", "by_id"]).withColumn("rank", F.when(F.col("rank") <= percent * n // 100, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")).select(columns))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents that resemble the benchmark table."""
    return resample(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
