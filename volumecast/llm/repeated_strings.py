"""Removal of long strings that occur more than once anywhere in a corpus.

The result is that of a suffix array sorted as deep as the threshold, where equal neighbours
are repeated strings. No suffixes are sorted, though: passes group the strings by fingerprints
of ever longer pieces and drop those that are alone (see ``repeated_windows``)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volumecast.llm.repeated_windows import Windows, map_repeats
from volumecast.llm.words import BYTE_VALUES, text_bytes

MIN_BYTES = 400
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(texts)
    return BYTE_VALUES[data], at


def sums_by_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[at])


def _report(docs: pa.Table, covered: np.ndarray) -> pa.Table:
    data, at = text_bytes(docs["text"].combine_chunks())
    opens = covered.copy()
    opens[1:] &= ~covered[:-1]
    begins = at[:-1][np.diff(at) > 0]
    opens[begins] = covered[begins]
    removed = sums_by_text(covered, at)
    kept, kept_at = data[~covered].tobytes(), at - np.concatenate([[0], np.cumsum(removed)])
    hashes = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(kept_at, kept_at[1:])]
    return pa.table([docs["doc_id"].cast(pa.int64()), np.diff(at), removed, sums_by_text(opens, at), hashes],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, spread: int = 64) -> DataFrame:
    """What stays of each text without the bytes of any string of `min_bytes` bytes that also
    starts elsewhere, in the same text or another: sizes, the number of removed stretches and
    the digest of the rest. `spread` is a power of two below `min_bytes`.

    Strings are judged on the texts as given, so all copies go. A null text counts as empty;
    shorter texts stay whole."""
    return map_repeats(docs, Windows(_byte_values, min_bytes, spread, earlier=False), _report, SCHEMA)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of all documents."""
    return remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
