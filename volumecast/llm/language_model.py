"""Texts scored by a hidden Markov model of words, learned from the same corpus.

Frequent words are symbols of their own; rare words share one symbol and are then drawn by
their counts, so every text has an exact probability. Baum-Welch counts are summed over all
partitions, the corpus being read in folds with an update of the model after each. An update
uses the latest counts of every fold, so all documents weigh alike in the final model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.storage import shared_folder
from volumecast.llm.words import lower_ascii, split_words, text_slices

#: A word that makes up at least this share of the training tokens has its own symbol, so
#: there are at most 1 / FREQUENT of them, whatever the size of the corpus.
FREQUENT = 1e-5
STATES, FOLDS, EPOCHS = 6, 4, 3
#: Words of a training sequence, and sequences held in memory at once.
PIECE, PIECES_AT_ONCE = 128, 4096
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 1, false)"


class Vocabulary(NamedTuple):
    """Frequent words by ascending hash. Symbol len(hash) is any rare word, the next the end."""
    hash: np.ndarray
    count: np.ndarray
    #: Training texts, each with one end.
    texts: int
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 of the smoothed share of words with these counts among all tokens."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    #: By symbol and state.
    emit: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): hash and count of each word of `docs`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at in text_slices(batches, size=2 << 20):
            words, counts = np.unique(split_words(lower_ascii(data), at).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, texts: int) -> Vocabulary:
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.where(F.col("n") >= max(1.0, FREQUENT * (words + texts))).toPandas()
    hashes, n = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], texts, words + texts, distinct + (texts > 0),
                      words - int(n.sum()), distinct - len(n))


def _symbols(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    if not len(vocabulary.hash):
        return np.zeros(len(hashes), np.int32)
    at = np.minimum(np.searchsorted(vocabulary.hash, hashes), len(vocabulary.hash) - 1)
    return np.where(vocabulary.hash[at] == hashes, at, len(vocabulary.hash)).astype(np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, held_out, fold and the symbols of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            words = split_words(lower_ascii(data), at)
            first = words.first + np.arange(len(words.first))
            symbols = np.full(first[-1], len(vocabulary.hash) + 1, np.int32)
            symbols[np.arange(len(words.hash)) + words.text_of_word()] = _symbols(vocabulary, words.hash)
            lists = pa.ListArray.from_arrays(first.astype(np.int32), symbols)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "held_out", "fold")), lists],
                                             names=["doc_id", "held_out", "fold", "symbols"])

    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), fold, "text")
            .mapInArrow(run, "doc_id long, held_out boolean, fold int, symbols array<int>"))


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("symbols")
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def expected_counts(model: Model, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions, for sequences (rows) padded with -1."""
    rows, length = symbols.shape
    used = symbols >= 0
    likely = np.where(used[..., None], model.emit[symbols], 1)
    ahead = np.empty((length, rows, STATES), np.float32)
    scale = np.ones((length, rows, 1), np.float32)
    for t in range(length):
        now = (ahead[t - 1] @ model.move if t else model.start) * likely[:, t]
        scale[t] = now.sum(1, keepdims=True)
        ahead[t] = now / scale[t]
    moves, back = np.zeros((STATES, STATES)), np.ones((rows, STATES), np.float32)
    emits = np.zeros((len(model.emit), STATES))
    for t in range(length - 1, -1, -1):
        state = ahead[t] * back
        state *= used[:, t, None] / np.maximum(state.sum(1, keepdims=True), 1e-30)
        likely[:, t], next_back = state, likely[:, t] * back / scale[t]
        if t:
            moves += (ahead[t - 1].T @ (next_back * used[:, t, None])) * model.move
            back = np.where(used[:, t, None], next_back @ model.move.T, back)
    flat = symbols[used]
    for s in range(STATES):
        emits[:, s] = np.bincount(flat, likely[..., s][used], len(model.emit))
    return likely[:, 0].sum(0), moves, emits


def _count_fold(encoded: DataFrame, model: Model) -> np.ndarray:
    """Summed counts: a row for each symbol, one for the starts, then the moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.emit) + 1 + STATES, STATES))
        for batch in batches:
            values, at = _lists(batch)
            size = np.diff(at)
            pieces = -(-size // PIECE)
            start = np.repeat(at[:-1], pieces) + PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            end = np.minimum(start + PIECE, np.repeat(at[1:], pieces))
            order = np.argsort(end - start)
            for lo in range(0, len(order), PIECES_AT_ONCE):
                part = order[lo:lo + PIECES_AT_ONCE]
                place = start[part, None] + np.arange((end - start)[part].max())
                symbols = np.where(place < end[part, None], values[np.minimum(place, len(values) - 1)], -1)
                starts, moves, emits = expected_counts(model, symbols)
                total += np.concatenate([emits, starts[None], moves])
        rows = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s]) for s in range(STATES))],
                                         names=["row", *(f"s{s}" for s in range(STATES))])

    columns = [f"s{s}" for s in range(STATES)]
    summed = (encoded.mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    total = np.zeros((len(model.emit) + 1 + STATES, STATES))
    total[summed["row"].to_numpy(np.int64)] = summed[columns].to_numpy()
    return total


def _model(counts: np.ndarray, share: np.ndarray) -> Model:
    emits, start, move = counts[:len(share)] + share[:, None], counts[len(share)] + 1, counts[len(share) + 1:] + 1
    return Model((start / start.sum()).astype(np.float32), (move / move.sum(1, keepdims=True)).astype(np.float32),
                 (emits / emits.sum(0)).astype(np.float32))


def train(encoded: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch over all rows of `encoded` that are not held out, EPOCHS times."""
    share = np.append(vocabulary.count, [vocabulary.rare_tokens, vocabulary.texts]) + 0.5
    share = share / share.sum()
    noise = np.random.default_rng(0).exponential(1, (len(share), STATES))
    model = _model(np.concatenate([1e3 * noise * share[:, None], np.ones((1, STATES)), np.eye(STATES) * 50 * STATES]), share)
    latest = np.zeros((FOLDS, len(share) + 1 + STATES, STATES))
    for update in range(EPOCHS * FOLDS):
        fold = update % FOLDS
        latest[fold] = _count_fold(encoded.where((F.col("fold") == fold) & ~F.col("held_out")), model)
        if latest.any():
            model = _model(latest.sum(0), share)
    return model


def log_likelihood(model: Model, values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """log10 probability of each whole sequence values[at[i]:at[i + 1]], by the scaled
    forward recursion over all sequences side by side, the longest first."""
    order = np.argsort(at[:-1] - at[1:], kind="stable")
    start, size = at[:-1][order], np.diff(at)[order]
    left = len(size) - np.searchsorted(size[::-1], np.arange(size.max(initial=0)), "right")
    total, state = np.zeros(len(size)), np.tile(model.start, (len(size), 1))
    for t, rows in enumerate(left):
        state = (state[:rows] @ model.move if t else state[:rows]) * model.emit[values[start[:rows] + t]]
        scale = state.sum(1)
        total[:rows] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(size))
    out[order] = total
    return out


def _frequent_part(encoded: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    known = np.append(vocabulary.count, [0, vocabulary.texts])
    base = vocabulary.base(known)
    base[-2] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at = _lists(batch)
            if not len(values):
                continue
            sums = (np.add.reduceat(x[values], at[:-1]) for x in ((known > 0).astype(np.int64), base))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), *map(pa.array, sums),
                                              pa.array(log_likelihood(model, values, at))],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return encoded.select("doc_id", "symbols").mapInArrow(run, SUMS)


SUMS = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _rare_part(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The same sums for the rare words, none of which is frequent enough to crowd a join."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            words = split_words(lower_ascii(data), at)
            rare = np.flatnonzero(_symbols(vocabulary, words.hash) == len(vocabulary.hash))
            ids = rows.column("doc_id").cast(pa.int64()).take(pa.array(words.text_of_word()[rare]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.hash[rare].view(np.int64))], names=["doc_id", "word"])

    count = F.coalesce("n", F.lit(0))
    share = F.log10((count + 0.5) / F.lit(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    drawn = F.log10((count + 0.5) / F.lit(vocabulary.rare_tokens + 0.5 * (vocabulary.rare_distinct + 1)))
    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, word long").join(counts, "word", "left")
            .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), (count > 0).cast("long").alias("n_known"),
                    share.alias("base_score"), drawn.alias("score")))


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by word counts alone)
    and score (by the model), both as log10 probabilities of the whole text.

    A fifth of the documents is held out from all counts. A null or empty text consists of
    its end alone; rows that share a doc_id count as one document."""
    training = docs.where(f"not {HELD_OUT}")
    folder = shared_folder(spark)
    count_words(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = frequent_words(counts, training.count())
    encode(docs, vocabulary).write.partitionBy("fold", "held_out").parquet(f"{folder}/symbols")
    encoded = spark.read.schema("doc_id long, symbols array<int>, fold int, held_out boolean").parquet(f"{folder}/symbols")
    model = train(encoded, vocabulary)
    columns = ["n_tokens", "n_known", "base_score", "score"]
    return (_frequent_part(encoded, vocabulary, model).union(_rare_part(docs, counts, vocabulary))
            .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in columns))
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document."""
    return score_texts(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
