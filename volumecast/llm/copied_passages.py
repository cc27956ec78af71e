"""Removal of passages that a document copies from earlier ones.

The result is that of factoring each document against all those with a smaller id and
removing the long factors. The longest factors are not computed: passages of the shortest
length that counts are looked up by fingerprint (see ``repeated_windows``), and runs of
passages found make up the removed stretches."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volumecast.llm.repeated_strings import sums_by_text
from volumecast.llm.repeated_windows import Windows, map_repeats
from volumecast.llm.words import ragged, split_words, text_bytes

MIN_WORDS = 13
SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(*text_bytes(texts))
    return words.hash, words.first


def _report(docs: pa.Table, covered: np.ndarray) -> pa.Table:
    data, at = text_bytes(docs["text"].combine_chunks())
    words = split_words(data, at)
    size = words.end - words.start + 1
    kept = np.append(data, np.uint8(0))[ragged(words.start[~covered], size[~covered])]
    kept[np.cumsum(size[~covered]) - 1] = ord(" ")
    ends, kept = np.concatenate([[0], np.cumsum(sums_by_text(np.where(covered, 0, size), words.first))]), kept.tobytes()
    hashes = [hashlib.sha256(kept[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends, ends[1:])]
    return pa.table([docs["doc_id"].cast(pa.int64()), np.diff(words.first), sums_by_text(covered, words.first), hashes],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_copied_passages(docs: DataFrame, min_words: int = MIN_WORDS, spread: int = 8) -> DataFrame:
    """What stays of each text without the words of any passage of `min_words` words that also
    starts in a document with a smaller doc_id: numbers of words, and the digest of the kept
    words joined by single spaces. `spread` is a power of two below `min_words`.

    The first document keeps its passage. A null text has no words; rows that share a doc_id
    do not count as earlier than each other, and those without one come last."""
    return map_repeats(docs, Windows(_word_values, min_words, spread, earlier=True), _report, SCHEMA)


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied passages of all documents."""
    return remove_copied_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
