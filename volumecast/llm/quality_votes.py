"""Text quality by the votes of similar labelled documents.

Texts become vectors in a latent space of byte trigrams, learned from the whole corpus. Every
document is compared with every labelled one, and the most similar ones vote with their labels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.words import BYTE_VALUES, Fingerprints, ragged, split_words, text_slices

#: Labelled documents to learn from at most (the first by a hash of their id).
MAX_LABELLED = 4_000
#: Trigrams are hashed to so many features, which are reduced to so many dimensions.
FEATURES, DIMENSIONS = 512, 64
NEIGHBOURS = 10
#: A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4
#: Documents that are compared with all labelled ones at once.
BLOCK_ROWS = 1_000
THRESHOLD = 0.3
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"
#: Stands for every letter of a word that repeats the one before it; no UTF-8 text holds it.
REPEATED = 0xFF


class Model(NamedTuple):
    #: From trigram counts to latent dimensions, with the weight of each trigram.
    space: np.ndarray
    #: Unit vectors and labels of the labelled documents.
    vectors: np.ndarray
    labels: np.ndarray


def trigrams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Damped trigram counts, one row per text. Letters of repeated words are all alike, so that
    texts that stammer resemble each other whatever they say."""
    words, data = split_words(data, at), data.copy()
    again = np.zeros(len(words.start), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (np.diff(words.text_of_word()) == 0)
    data[ragged(words.start[again], (words.end - words.start)[again])] = REPEATED
    feature = (Fingerprints(BYTE_VALUES[data]).windows(3) % np.uint64(FEATURES)).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(feature)]
    inside = np.arange(3, len(feature) + 3) <= at[row + 1]
    counts = np.bincount(row[inside] * FEATURES + feature[inside], minlength=(len(at) - 1) * FEATURES)
    return np.log1p(counts.reshape(-1, FEATURES))


def unit_vectors(counts: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Positions in the latent space, scaled to length 1; texts without trigrams stay at 0."""
    found = counts @ space
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in blocks, each with the trigram counts of its texts."""
    for rows, data, at in text_slices(batches):
        for i in range(0, rows.num_rows, BLOCK_ROWS):
            edge = at[i:i + BLOCK_ROWS + 1]
            yield rows.slice(i, BLOCK_ROWS), trigrams(data[edge[0]:edge[-1]], edge - edge[0])


def latent_space(docs: DataFrame) -> np.ndarray:
    """Trigram weights times the main directions of the whole corpus. Tasks add up products of
    trigram counts, whose number does not depend on the corpus."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, held, n = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES), 0
        for rows, counts in count_blocks(batches):
            products, held, n = products + counts.T @ counts, held + (counts > 0).sum(axis=0), n + rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([products.ravel(), held, [n]]).tobytes()])], names=["sums"])

    sums = (docs.select("text").mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
            .treeAggregate(np.zeros(FEATURES * FEATURES + FEATURES + 1), np.add, np.add))
    products, held, n = sums[:FEATURES ** 2].reshape(FEATURES, FEATURES), sums[FEATURES ** 2:-1], sums[-1]
    weights = 1 + np.log((1 + n) / (1 + held))
    directions = np.linalg.eigh(products * np.outer(weights, weights))[1][:, -DIMENSIONS:]
    return weights[:, None] * directions


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A latent space of all documents, with at most MAX_LABELLED labelled ones outside the
    held-out fifth. Of differing labels of a document the higher one counts."""
    labels = (labels.where("doc_id is not null and quality is not null and not " + HELD_OUT)
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    space = latent_space(docs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts in count_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(list(unit_vectors(counts, space)), pa.list_(pa.float32()))],
                                             names=["doc_id", "quality", "vector"])

    placed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(labels), "doc_id").select("doc_id", "text", "quality")
              .mapInArrow(place, "doc_id long, quality double, vector array<float>").orderBy("doc_id", "vector").limit(MAX_LABELLED).collect())
    return Model(space, np.array([row.vector for row in placed], np.float32).reshape(-1, DIMENSIONS), np.array([row.quality for row in placed]))


def vote(model: Model, vectors: np.ndarray) -> np.ndarray:
    """Mean label of the most similar labelled documents, weighted by similarity. Where none is
    similar, the mean of all labels; without labels, one half."""
    usual = model.labels.mean() if len(model.labels) else 0.5
    if len(model.labels) <= NEIGHBOURS:
        return np.full(len(vectors), usual)
    cosines = vectors @ model.vectors.T
    nearest = np.argpartition(-cosines, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** SHARPNESS
    total = weights.sum(axis=1)
    return np.where(total > 0, (weights * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-30), usual).clip(0, 1)


def score_quality(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and quality score of every row, from 0 to 1; null and empty texts get the mean label."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts in count_blocks(batches):
            scores = vote(shared.value, unit_vectors(counts, shared.value.space))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(spark, docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
