"""How the tokens of two tokenizers correspond, judged over a whole corpus.

Both tokenizers cut a text into tokens; where a token of each ends at the same byte, the text
is cut into groups. Tokens of one group are linked. The number of documents that link a pair
of token ids tells a lasting correspondence from a chance one."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volumecast.llm.storage import cut_lineage
from volumecast.llm.words import BYTE_VALUES, Fingerprints, mix, ragged, text_slices

#: Text that is aligned at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Texts whose pairs are counted or looked up at once.
ROWS_AT_ONCE = 2000
#: Up to this many distinct pairs (16 bytes each) are sent to all executors; more are joined.
MAX_BROADCAST_PAIRS = 4_000_000
#: So many stretches of text are encoded at once.
JOINED = 500
#: First bytes of UTF-8 characters that may be white space (the ASCII ones, and U+0085 to U+3000).
MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Both tokenizers, and the bytes that each token stands for."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        """`byte_level`: the JSON text of a byte-level BPE tokenizer; `pieces`: a SentencePiece model."""
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = {c: b for b, c in enumerate(_byte_letters())}
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(letters[c] for c in name if c in letters) for name in names]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)]
        self.first_sizes, self.second_sizes = (np.array([len(b) for b in t], np.int64) for t in (self.first_bytes, self.second_bytes))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the pieces must not reach across a space")

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Tokens of both kinds for each text, with a space before it; None where a tokenizer
        does not give the text back byte by byte."""
        first = [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        second = self.second.encode(texts, num_threads=1)
        return [(a, b) if b"".join(map(self.first_bytes.__getitem__, a)) == (" " + t).encode() == b"".join(map(self.second_bytes.__getitem__, b)) else None
                for a, b, t in zip(first, second, texts)]


def _byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it can be
    printed, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def load_encoder(byte_level: str, pieces: bytes) -> Encoder:
    return Encoder(byte_level, pieces)


def split_texts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the stretches between single spaces, and whether white space may be at
    their ends. No token of either tokenizer reaches across a space between two other
    characters, so that each stretch can be encoded by itself."""
    lead = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))
    solid = ~MAYBE_SPACE[data[lead]]
    cut = np.flatnonzero((data[1:-1] == 0x20) & solid[:-2] & solid[2:]) + 1
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    cut = cut[~edge[cut] & ~edge[cut + 1]]
    filled = np.diff(at) > 0
    start, end = np.sort(np.concatenate([at[:-1][filled], cut + 1])), np.sort(np.concatenate([at[1:][filled], cut]))
    return start, end, ~(solid[start] & solid[end - 1])


def sum_by(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values by key, for the keys 0 to n - 1."""
    out = np.zeros(n, np.int64)
    np.add.at(out, keys, values)
    return out


class Tokens(NamedTuple):
    """The tokens of one tokenizer over all distinct stretches, one after the other."""
    ids: np.ndarray
    group: np.ndarray
    per_stretch: np.ndarray

    def counted(self, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of the distinct ids of each group, by group."""
        key, times = np.unique(self.group * n_ids + self.ids, return_counts=True)
        return key // n_ids, key % n_ids, times


class Alignment(NamedTuple):
    """Stretches `text` (by row of the slice) and `stretch` (of the distinct ones) say what
    the texts consist of; the rest describes the distinct stretches."""
    text: np.ndarray
    stretch: np.ndarray
    first: Tokens
    second: Tokens
    groups: np.ndarray
    #: Links of equal token ids within a group count once, with their number.
    link_stretch: np.ndarray
    pair: np.ndarray
    links: np.ndarray


def align(encoder: Encoder, data: np.ndarray, at: np.ndarray) -> Alignment:
    """Align all texts of a slice. A text that a tokenizer does not give back byte by byte
    has no tokens. Each distinct stretch is encoded once."""
    start, end, loose = split_texts(data, at)
    _, sample, stretch = np.unique(Fingerprints(BYTE_VALUES[data]).spans(start, end), return_index=True, return_inverse=True)
    # Many stretches are encoded as one text, but for those with white space at their ends.
    order = np.argsort(loose[sample], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    sample, stretch, tight = sample[order], place[stretch], len(order) - int(loose[sample].sum())
    raw = data.tobytes()
    stretches = [raw[a:b].decode() for a, b in zip(start[sample].tolist(), end[sample].tolist())]
    edge = [*range(0, tight, JOINED), *range(tight, len(order) + 1)]
    tokens, same = [], np.ones(len(order), bool)
    for i, j, found in zip(edge, edge[1:], encoder.encode([" ".join(stretches[i:j]) for i, j in zip(edge, edge[1:])])):
        alone = [found] if found else encoder.encode(stretches[i:j])
        tokens += [t for t in alone if t]
        if not found:
            same[i:j] = [t is not None for t in alone]
    text = np.searchsorted(at, start, "right") - 1
    whole = np.ones(len(at) - 1, bool)
    whole[text[~same[stretch]]] = False
    ids_a, ids_b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64) for side in (0, 1))
    end_a, end_b = np.cumsum(encoder.first_sizes[ids_a]), np.cumsum(encoder.second_sizes[ids_b])
    until = np.cumsum(np.where(same, (end - start)[sample] + 1, 0))
    n_a, n_b = (np.diff(np.searchsorted(ends, until, "right"), prepend=0) for ends in (end_a, end_b))
    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    a, b = Tokens(ids_a, np.searchsorted(cuts, end_a), n_a), Tokens(ids_b, np.searchsorted(cuts, end_b), n_b)
    group_a, id_a, times_a = a.counted(len(encoder.first_bytes))
    group_b, id_b, times_b = b.counted(len(encoder.second_bytes))
    size = np.bincount(group_b, minlength=len(cuts))
    left = np.repeat(np.arange(len(group_a)), size[group_a])
    right = ragged((np.cumsum(size) - size)[group_a], size[group_a])
    of_group = np.zeros(len(cuts), np.int64)
    of_group[a.group] = np.repeat(np.arange(len(stretches)), n_a)
    return Alignment(text[whole[text]], stretch[whole[text]], a, b, np.bincount(of_group, minlength=len(stretches)),
                     of_group[group_a[left]], id_a[left] * len(encoder.second_bytes) + id_b[right], times_a[left] * times_b[right])


def pairs_of_texts(found: Alignment, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of each of the `n` texts of a slice, how many links of the text have
    each, and where the pairs of each text begin."""
    pairs, code = np.unique(found.pair, return_inverse=True)
    size = np.bincount(found.link_stretch, minlength=len(found.groups))
    once, often = np.unique(found.text * len(size) + found.stretch, return_counts=True)
    text, stretch = once // max(1, len(size)), once % max(1, len(size))
    here = ragged((np.cumsum(size) - size)[stretch], size[stretch])
    key, times = np.repeat(text, size[stretch]) * len(pairs) + code[here], np.repeat(often, size[stretch]) * found.links[here]
    order = np.argsort(key)
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, times = key[first], np.add.reduceat(times, first) if len(first) else times
    return pairs[key % max(1, len(pairs))], times, np.searchsorted(key, np.arange(n + 1) * len(pairs))


def row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


class PairIndex:
    """A minimal perfect hash of distinct pairs: each has a slot of its own, from 0 on.

    On each level the pairs hash to twice as many places as there are pairs; those alone at
    their place stay there, the others go on to the next level. A pair's slot is the number of
    taken places before its own. The pair at each slot is kept, to tell unknown ones."""

    def __init__(self, pairs: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.ranks: list[np.ndarray] = []
        left, taken = pairs, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            self.ranks.append(np.cumsum(alone) - 1 + taken)
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.pairs = np.full(len(pairs), -1, np.int64)
        self.pairs[self._find(pairs)] = pairs

    @staticmethod
    def _places(pairs: np.ndarray, level: int, n: int) -> np.ndarray:
        return (mix(pairs.astype(np.uint64) + np.uint64(level << 48)) % np.uint64(n)).astype(np.int64)

    def _find(self, pairs: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        for level, (alone, rank) in enumerate(zip(self.levels, self.ranks)):
            place = self._places(pairs[left], level, len(alone))
            hit = alone[place]
            slots[left[hit]] = rank[place[hit]]
            left = left[~hit]
        return slots

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """The slot of each pair; an unknown pair is an error."""
        slots = self._find(pairs)
        if len(pairs) and not (len(self.pairs) and np.array_equal(self.pairs[slots], pairs)):
            raise KeyError("a pair is not in the index")
        return slots


class Counts(NamedTuple):
    """How many documents link each pair, by its slot, and the most for any pair of a first id."""
    index: PairIndex
    documents: np.ndarray
    most: np.ndarray


def count_pairs(partial: DataFrame, n_first: int, n_second: int) -> Counts:
    """Add up partial counts (pair, documents). Every task fills one dense vector; the vectors
    are summed as a tree, so that the Spark driver gets few of them."""
    index = PairIndex(np.array([row.pair for row in partial.select("pair").distinct().collect()], np.int64))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.pairs), np.int64)
        for batch in batches:
            np.add.at(counts, index.slots(batch.column("pair").to_numpy()), batch.column("documents").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])

    vectors = partial.mapInArrow(fill, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    documents = vectors.treeAggregate(np.zeros(len(index.pairs), np.int64), np.add, np.add)
    most = np.zeros(n_first, np.int64)
    np.maximum.at(most, index.pairs // n_second, documents)
    return Counts(index, documents, most)


def group_texts(found: Alignment) -> list[bytes]:
    """The groups of each distinct stretch, as `a1,a2|b1;a3|b2;`."""
    ids = np.concatenate([found.first.ids, found.second.ids])
    side = np.concatenate([2 * found.first.group, 2 * found.second.group + 1])
    order = np.argsort(side, kind="stable")
    ids, side = ids[order], side[order]
    numbers = [b"%d," % i for i in range(int(ids.max(initial=0)) + 1)]
    size = np.fromiter(map(len, numbers), np.int64)
    text = np.frombuffer(b"".join(numbers), np.uint8)[ragged((np.cumsum(size) - size)[ids], size[ids])]
    ends = np.cumsum(size[ids])
    last = np.flatnonzero(np.diff(side, append=-1))
    text[ends[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    until = np.concatenate([[0], ends])[np.cumsum(found.first.per_stretch + found.second.per_stretch)].tolist()
    raw = text.tobytes()
    return [raw[i:j] for i, j in zip([0, *until], until)]


SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: The same before pairs are counted: the distinct pairs of each text, with the links that have each.
ALIGNED = SCHEMA.replace("n_best long, count_sum long", "pairs array<long>, times array<long>")


def align_documents(spark: SparkSession, docs: DataFrame, byte_level: str, pieces: bytes,
                    max_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Per row of `docs` (doc_id, text): its tokens of both kinds, groups and links; the links
    whose pair is the most frequent one of its first id (`n_best`); the documents that hold
    each link's pair, summed (`count_sum`); and a digest of the groups.

    A null or empty text has no tokens, nor has one that a tokenizer does not give back byte
    by byte. Repeated rows each count as a document. Other columns are left out."""
    files = spark.sparkContext.broadcast((byte_level, pieces))
    encoder = load_encoder(byte_level, pieces)
    n_first, n_second = len(encoder.first_bytes), len(encoder.second_bytes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    names_out = [part.split()[0] for part in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, size=SLICE_BYTES):
            found = align(load_encoder(*files.value), data, at)
            measures = (found.first.per_stretch, found.second.per_stretch, found.groups, sum_by(found.link_stretch, found.links, len(found.groups)))
            per_text = [pa.array(sum_by(found.text, m[found.stretch], len(at) - 1)) for m in measures]
            names, edge = group_texts(found), np.searchsorted(found.text, np.arange(len(at))).tolist()
            digests = [hashlib.sha256(b"".join(map(names.__getitem__, found.stretch[i:j].tolist()))[:-1]).hexdigest() if i < j else ""
                       for i, j in zip(edge, edge[1:])]
            pairs, times, first = pairs_of_texts(found, len(at) - 1)
            lists = [pa.ListArray.from_arrays(first.astype(np.int32), values) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *per_text, *lists, pa.array(digests, pa.string())], names=names_out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            pairs, documents = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

    aligned = cut_lineage(spark, docs.mapInArrow(run, ALIGNED))
    partial = cut_lineage(spark, aligned.select("pairs").mapInArrow(count, "pair long, documents long"))
    if partial.select("pair").distinct().count() > max_pairs:
        return _join_counts(spark, aligned, partial, n_second)
    counts = spark.sparkContext.broadcast(count_pairs(partial, n_first, n_second))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, documents, most = counts.value
        for batch in row_slices(batches):
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy())])
            held = documents[index.slots(pairs)]
            n_best, count_sum = (pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[ends]))
                                 for x in (times * (held == most[pairs // n_second]), times * held))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], n_best, count_sum, batch.column("groups_sha256")],
                                             names=[*names_out[:5], "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(look_up, SCHEMA)


def _join_counts(spark: SparkSession, aligned: DataFrame, partial: DataFrame, n_second: int) -> DataFrame:
    """The same measures where there are too many pairs to send to all executors."""
    aligned = cut_lineage(spark, aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = partial.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = counts.withColumn("first", F.floor(F.col("pair") / n_second))
    most = counts.groupBy("first").agg(F.max("documents").alias("most"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(counts.join(most, "first"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignments of the documents table under a byte-level and a SentencePiece vocabulary, from
    `tokenizer_dir` (by default the folder that TOKENIZER_DIR names)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return align_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes())
