"""Words and fingerprints of many texts at once, as numpy arrays over their UTF-8 bytes.

A 64-bit fingerprint of any span is a difference of prefix sums, so that every word and
every window of a text costs a few vector operations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Bytes that separate words: the space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def _power_table(name: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        table = np.full(max(n, 2 * len(_powers[name])), np.uint64(factor))
        table[0] = 1
        _powers[name] = np.cumprod(table)
    return _powers[name][:n]


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] values, then the same from start[1] on, ..."""
    first = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(start - first, size)


class Fingerprints:
    """Fingerprints of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table("up", BASE, n), out=self.sums[1:])
        self.down = _power_table("down", BASE_INVERSE, n + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """Of the window that starts at each place where one fits."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.down[:n])


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    #: Words first[i] to first[i + 1] belong to text i.
    first: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about `size` bytes of text (or one longer text), each with its
    texts' bytes and offsets, to bound the memory of what is computed from them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_bytes(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
            yield batch.slice(lo, hi - lo), data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
            lo = hi


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def split_words(data: np.ndarray, at: np.ndarray, separators: bytes = SPACES) -> Words:
    """The longest runs without a separator in each text."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    inside = np.concatenate([[False], inside[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, np.searchsorted(start, at), Fingerprints(BYTE_VALUES[data]).spans(start, end))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that `split_words` gives to these words."""
    data, at = text_bytes(pa.array(words, pa.string()))
    return Fingerprints(BYTE_VALUES[data]).spans(at[:-1], at[1:])
