"""SentencePiece encoding and decoding with a unigram model.

The most likely pieces of a text are found by the Viterbi algorithm over a double-array
trie of the vocabulary. A piece never runs from one word into the next, so each slice of
texts encodes its distinct words once, all of them side by side as numpy arrays.

Characters outside the vocabulary become one piece per UTF-8 byte, so decoding gives back
every text exactly."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from volumecast.llm.words import BYTE_VALUES, Fingerprints, ragged, text_slices

MARKER, SPACE = "▁", 0x20
MODEL_FILE = "piece_bpe_32k.model"
#: How far the log score of a character outside the vocabulary lies below the lowest piece.
UNKNOWN_PENALTY = 10.0
SLICE_BYTES = 1 << 18
#: Bytes of distinct words that are searched for pieces at once; a longer word goes by itself.
WORD_BYTES = 1 << 16
SCHEMA = "doc_id long, n_tokens long, tokens array<int>, round_trip boolean"


class Pieces(NamedTuple):
    """A vocabulary as a double-array trie over bytes, in which the marker is a space: the
    child of node n by byte b is base[n] + b if check[base[n] + b] is n."""
    base: np.ndarray
    check: np.ndarray
    #: Id of the piece that ends at a node, else -1.
    piece: np.ndarray
    score: np.ndarray
    #: Id of the piece for each single byte.
    byte: np.ndarray
    unknown: float
    #: The bytes of all pieces, and where each begins.
    data: np.ndarray
    at: np.ndarray


def build_pieces(pieces: list[tuple[str, float]], byte_ids: list[int]) -> Pieces:
    """`pieces` by id, empty for those that no text uses; `byte_ids` of the 256 bytes."""
    tree: list[dict[int, int]] = [{}]
    ends = [-1]
    spelled = [text.replace(MARKER, " ").encode() for text, _ in pieces]
    for number, word in enumerate(spelled):
        node = 0
        for byte in word:
            if byte not in tree[node]:
                tree[node][byte] = len(tree)
                tree.append({})
                ends.append(-1)
            node = tree[node][byte]
        if word:
            ends[node] = number
    size = 8 * len(tree) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free, near, taken, queue = 256, 256, bytearray(size), [(0, 0)]
    taken[0] = 1
    for node, slot in queue:
        piece[slot] = ends[node]
        children = sorted(tree[node])
        if not children:
            continue
        free = taken.index(0, free)
        at = first = (free if len(children) == 1 else near) - children[0]
        while any(taken[at + byte] for byte in children):
            at += 1
        if at > first + 4:  # the slots up to here are too full for nodes with several children
            near = at + children[0]
        base[slot] = at
        for byte in children:
            taken[at + byte], check[at + byte] = 1, slot
            queue.append((tree[node][byte], at + byte))
    for byte, number in enumerate(byte_ids):
        spelled[number] = bytes([byte])
    score = np.array([s for _, s in pieces])
    end = taken.rindex(1) + 257
    return Pieces(base[:end].copy(), check[:end].copy(), piece[:end].copy(), score, np.array(byte_ids, np.int32),
                  min(s for text, s in pieces if text) - UNKNOWN_PENALTY, np.frombuffer(b"".join(spelled), np.uint8),
                  np.concatenate([[0], np.cumsum([len(w) for w in spelled])]))


def load_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model file with byte fallback. A model that was
    built by merges holds ranks instead of log scores; by Zipf's law, the log probability
    of the piece of rank r is taken as -log(r + 1)."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log1p(np.maximum(1, np.minimum(-scores, len(ids))))
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    return build_pieces([(model.id_to_piece(i) if usable[i] else "", float(scores[i])) for i in ids],
                        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])


def _matches(model: Pieces, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, piece, score) of all pieces in `data`, of which none may pass end[start]."""
    start, node, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
    single = np.zeros(len(data), bool)
    lead = (data & 0xC0) != 0x80
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    depth = 0
    while len(start):
        to = model.base[node] + data[start + depth]
        on = (model.check[to] == node) & (model.base[node] > 0)
        start, node, depth = start[on], to[on], depth + 1
        whole = model.piece[node] >= 0
        found.append((start[whole], start[whole] + depth, model.piece[node[whole]]))
        single[start[whole & (width[start] == depth)]] = True
        on = start + depth < end[start]
        start, node = start[on], node[on]
    known = single[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))]
    other = np.flatnonzero(~known)
    begins, ends, pieces = (np.concatenate(c) for c in zip(*found, (other, other + 1, model.byte[data[other]]), strict=True))
    scores = model.score[pieces]
    if len(other):
        scores[-len(other):] = np.where(lead[other], model.unknown, 0)
    return begins, ends, pieces, scores


def best_pieces(model: Pieces, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the likeliest pieces of each stretch data[at[i]:at[i + 1]], and their number."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int32), np.zeros(len(at) - 1, np.int64)
    begins, ends, pieces, scores = _matches(model, data, np.repeat(at[1:], np.diff(at)))
    crossed = np.cumsum(np.bincount(begins + 1, minlength=n + 2) - np.bincount(ends, minlength=n + 2))[:n + 1]
    cuts = np.maximum.accumulate(np.where(crossed == 0, np.arange(n + 1), 0))
    step = ends - cuts[begins]
    order = np.lexsort((begins, ends, step))
    begins, ends, pieces, scores, step = (x[order] for x in (begins, ends, pieces, scores, step))
    best, came, chosen = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int32)
    borders = np.concatenate([[0], np.flatnonzero(np.diff(step)) + 1, [len(step)]])
    new_end = np.concatenate([[True], ends[1:] != ends[:-1]])
    for lo, hi in zip(borders[:-1], borders[1:], strict=True):
        total = np.where(cuts[begins[lo:hi]] == begins[lo:hi], 0, best[begins[lo:hi]]) + scores[lo:hi]
        group = np.flatnonzero(new_end[lo:hi])
        top = np.maximum.reduceat(total, group)
        win = np.flatnonzero(total == np.repeat(top, np.diff(np.append(group, hi - lo))))[::-1] + lo
        came[ends[win]], chosen[ends[win]] = begins[win], pieces[win]
        best[ends[lo:hi][group]] = top
    on_path = np.zeros(n + 1, bool)
    place = at[1:][np.diff(at) > 0]
    while len(place):
        on_path[place] = True
        place = came[place]
        place = place[~on_path[place] & (place > 0)]
    used = np.flatnonzero(on_path)
    return chosen[used], np.diff(np.searchsorted(used, at, "right"))


def encode(model: Pieces, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts' pieces and the number of each text; a text that is not empty gets a
    space in front, as the model expects."""
    size = np.diff(at)
    add = (size > 0).astype(np.int64)
    new_at = np.concatenate([[0], np.cumsum(size + add)])
    text = np.full(new_at[-1], SPACE, np.uint8)
    text[ragged(new_at[:-1] + add, size)] = data
    opens = text == SPACE
    opens[1:] &= text[:-1] != SPACE
    opens[new_at[:-1][size > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(text))
    _, first, number = np.unique(Fingerprints(BYTE_VALUES[text]).spans(start, end), return_index=True, return_inverse=True)
    length = (end - start)[first]
    until = np.cumsum(length)
    edge = np.unique(np.append(np.searchsorted(until, np.arange(0, length.sum(), WORD_BYTES)), len(length)))
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
    for lo, hi in zip(edge, edge[1:]):
        found.append(best_pieces(model, text[ragged(start[first[lo:hi]], length[lo:hi])], np.concatenate([[0], np.cumsum(length[lo:hi])])))
    pieces, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    places = np.cumsum(counts) - counts
    per_text = np.diff(np.concatenate([[0], np.cumsum(counts[number])])[np.searchsorted(start, new_at)])
    return pieces[ragged(places[number], counts[number])], per_text


def decode(model: Pieces, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the texts with these pieces."""
    size = np.diff(model.at)[pieces]
    data = model.data[ragged(model.at[:-1][pieces], size)]
    at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
    keep = np.ones(len(data), bool)
    keep[at[:-1][counts > 0]] = False
    return data[keep], at - np.concatenate([[0], np.cumsum(counts > 0)])


def tokenize(docs: DataFrame, model: Pieces) -> DataFrame:
    """doc_id, number of tokens, token ids, and whether decoding them gives the text back.
    A null or empty text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, size=SLICE_BYTES):
            tokens, counts = encode(model, data, at)
            back, back_at = decode(model, tokens, counts)
            same = np.diff(back_at) == np.diff(at)
            if not same.all() or not np.array_equal(back, data):
                same = [back[a:b].tobytes() == data[c:d].tobytes()
                        for a, b, c, d in zip(back_at, back_at[1:], at, at[1:])]
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), tokens)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(counts), lists, pa.array(same)],
                                             names=["doc_id", "n_tokens", "tokens", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document."""
    return tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), load_pieces(default_model()))
