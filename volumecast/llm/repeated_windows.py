"""Passages that occur more than once in a corpus, found without comparing texts in pairs.

A window is a run of `length` tokens. Windows are sorted into groups by ever longer pieces
of them, and those left alone in their group drop out after each pass:

1. by an anchor, the piece of the window with the smallest fingerprint; neighbouring windows
   mostly share it, so one row stands for a whole run of windows;
2. by everything that such a run covers, which settles the inside of repeated passages;
3. by the whole window, for the runs at the edges of passages.

Documents are dealt into parts of a few megabytes. A part sends each distinct key once, with
its count and smallest document, however often the key occurs there, so a passage that a
third of all documents share puts no more than one row per part into a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumecast.llm.words import Fingerprints, mix, ragged

PART_BYTES = 4 << 20
#: Windows handled at once, and the bits that hold a place among them.
STEP, PLACE = 1 << 20, np.uint64((1 << 21) - 1)
NO_DOC = np.iinfo(np.int64).max
#: A key of a part with the smallest document and the number of windows or runs; on the way
#: back, these are of all parts and `content` tells whether the group is still mixed. Rows
#: with n = 0 carry settled tokens from `key` to `content`.
ROWS = "part int, key long, content long, doc long, n long"
COLUMNS = ("part", "key", "content", "doc", "n")


class Windows(NamedTuple):
    #: The tokens of the texts as 64-bit values, and their offsets, by text.
    tokens: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    length: int
    #: Neighbouring windows that choose their anchor together; a power of two.
    spread: int
    #: Whether only copies of a document with a smaller id count as repeated.
    earlier: bool


class Runs(NamedTuple):
    """Runs of windows with one anchor, in a stretch of tokens from `offset` on."""
    offset: int
    prints: Fingerprints
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def find_runs(values: np.ndarray, at: np.ndarray, windows: Windows) -> Iterator[Runs]:
    length, spread = windows.length, windows.spread
    whole = np.ones(len(values), bool)
    cut = np.minimum(np.diff(at), length - 1)
    whole[ragged(at[1:] - cut, cut)] = False
    for lo in range(0, len(values) - length + 1, STEP):
        hi = min(lo + STEP, len(values) - length + 1)
        prints = Fingerprints(values[lo:hi + length - 1])
        pieces = prints.windows(length - spread + 1)
        least, width = (pieces & ~PLACE) | np.arange(len(pieces), dtype=np.uint64), 1
        while width < spread:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchor, inside = (least & PLACE).astype(np.int64), whole[lo:hi]
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]))
        size = np.diff(np.append(first, hi - lo))[inside[first]]
        first = first[inside[first]]
        shift = (anchor[first] - first).astype(np.uint64)
        yield Runs(lo, prints, first, size, pieces[anchor[first]].view(np.int64),
                   mix(prints.spans(first, first + size + length - 1) + shift).view(np.int64))


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each group begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    return order, np.flatnonzero(new)


def _table(*columns: np.ndarray) -> pa.Table:
    types = (pa.int32(), *[pa.int64()] * 4)
    return pa.table([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], names=list(COLUMNS))


def _distinct(part: int, key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> pa.Table:
    order, first = _groups(key, content)
    least = np.minimum.reduceat(doc[order], first) if len(first) else doc[:0]
    return _table(np.full(len(first), part), key[order][first], content[order][first], least, np.diff(np.append(first, len(order))))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each part about its keys that are repeated or in a mixed group."""
    rows = pa.Table.from_batches(batches, schema=_table(*[np.zeros(0, np.int64)] * 5).schema)
    carried = pc.equal(rows["n"], 0)
    yield from rows.filter(carried).to_batches()
    part, key, content, doc, n = (c.to_numpy() for c in rows.filter(pc.invert(carried)).columns)
    if not len(key):
        return
    order, first = _groups(key, content)
    size = np.diff(np.append(first, len(order)))
    total, least = np.add.reduceat(n[order], first), np.minimum.reduceat(doc[order], first)
    own_key = key[order][first]
    mixed = np.zeros(len(first), bool)
    mixed[1:] = own_key[1:] == own_key[:-1]
    mixed[:-1] |= mixed[1:]
    keep = np.repeat((total > 1) | mixed, size)
    out = (part[order], content[order], *(np.repeat(x, size) for x in (mixed, least, total)))
    yield from _table(*(x[keep] for x in out)).to_batches()


def _sorted(docs: pa.Table) -> pa.Table:
    """The same order in every pass, whatever order the rows arrive in."""
    return docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def _look_up(table: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which keys the table has, and its other columns for them."""
    known = table["key"].to_numpy()
    order = np.argsort(known)
    known = known[order]
    maybe = np.zeros(1 << 20, bool)
    maybe[known & (len(maybe) - 1)] = True
    found = np.flatnonzero(maybe[keys & (len(maybe) - 1)])
    at = np.searchsorted(known, keys[found])
    same = known[np.minimum(at, len(known) - 1)] == keys[found] if len(known) else np.zeros(0, bool)
    return found[same], [table[c].to_numpy()[order[at[same]]] for c in ("content", "doc", "n")]


def map_repeats(docs: DataFrame, windows: Windows, finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """`finish(docs, covered)` for each part of the documents (doc_id, text), with the tokens
    that repeated windows cover; it returns a table of `schema`."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // PART_BYTES)).cast("int")
    parts = docs.select(part.alias("part"), "doc_id", "text").groupBy("part")

    def read(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, at = windows.tokens(docs["text"].combine_chunks())
        ids = pc.fill_null(docs["doc_id"].cast(pa.int64()), NO_DOC).to_numpy()
        return values, at, np.repeat(ids, np.diff(at))

    def repeated(least: np.ndarray, total: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return least < doc if windows.earlier else total > 1

    def by_anchor(docs: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        values, at, doc = read(docs)
        found = [(r.anchor, doc[r.offset + r.start]) for r in find_runs(values, at, windows)]
        anchor, owner = (np.concatenate(c) for c in zip((np.zeros(0, np.int64),) * 2, *found, strict=True))
        return _distinct(docs["part"][0].as_py(), anchor, anchor, owner)

    def by_content(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        values, at, doc = read(docs)
        found = [(np.zeros(0, np.int64),) * 3]
        for r in find_runs(values, at, windows):
            again, _ = _look_up(answers, r.anchor)
            found.append((r.anchor[again], r.content[again], doc[r.offset + r.start[again]]))
        return _distinct(docs["part"][0].as_py(), *(np.concatenate(c) for c in zip(*found, strict=True)))

    def by_window(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        values, at, doc = read(docs)
        part = docs["part"][0].as_py()
        found, settled = [(np.zeros(0, np.int64),) * 2], np.zeros(len(values) + 1, np.int32)
        for r in find_runs(values, at, windows):
            again, (mixed, least, total) = _look_up(answers, r.content)
            start, size = r.start[again], r.size[again]
            owner = doc[r.offset + start]
            done = repeated(least, total, owner)
            np.add.at(settled, r.offset + start[done], 1)
            np.add.at(settled, r.offset + (start + size)[done] + windows.length - 1, -1)
            ask = (mixed > 0) & (~done | (least == owner))
            place = ragged(start[ask], size[ask])
            found.append((r.prints.windows(windows.length)[place].view(np.int64), doc[r.offset + place]))
        key, owner = (np.concatenate(c) for c in zip(*found, strict=True))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(settled) > 0, [0]]).astype(np.int8)))
        none = np.zeros(len(edges) // 2, np.int64)
        return pa.concat_tables([_distinct(part, key, key, owner), _table(none + part, edges[::2], edges[1::2], none, none)])

    def cover(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        values, at, doc = read(docs)
        carried = pc.equal(answers["n"], 0)
        settled, answers = answers.filter(carried), answers.filter(pc.invert(carried))
        change = np.zeros(len(values) + 1, np.int32)
        np.add.at(change, settled["key"].to_numpy(), 1)
        np.add.at(change, settled["content"].to_numpy(), -1)
        for r in find_runs(values, at, windows) if len(answers) else ():
            place, (_, least, total) = _look_up(answers, r.prints.windows(windows.length).view(np.int64))
            place = place[repeated(least, total, doc[r.offset + place])] + r.offset
            change[place] += 1
            change[place + windows.length] -= 1
        return finish(docs, np.cumsum(change[:-1]) > 0)

    rows = parts.applyInArrow(by_anchor, ROWS)
    for sort in (by_content, by_window):
        answers = rows.repartition("key").mapInArrow(_combine, ROWS)
        rows = parts.cogroup(answers.groupBy("part")).applyInArrow(sort, ROWS)
    answers = rows.repartition("key").mapInArrow(_combine, ROWS)
    return parts.cogroup(answers.groupBy("part")).applyInArrow(cover, schema)
