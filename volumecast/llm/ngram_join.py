"""Exact similarity join of documents by the Jaccard index of their word n-grams.

The incidence matrix of documents and n-grams is multiplied in blocks of columns. Sizes
bound how many n-grams two linked documents can differ in; with one block more than that,
they must agree on all n-grams of some block. So only documents that share a whole block
are multiplied out, and pairs below the bound never appear.

Equal sets are joined first and go on as one. Within a block, documents are compared with
its smallest one; only where that leaves several components are the others compared, across
components, so large groups of near copies cost one comparison for each member."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.components import connected_components
from volumecast.llm.storage import choose_rows, cut_lineage
from volumecast.llm.words import Fingerprints, lower_ascii, mix, ragged, split_words, text_slices

NGRAM, PERCENT = 5, 80
#: Bits of the parity that goes with each member of a block. They are many for the n-grams of most
#: texts, so that hardly any pairs but those that link leave a block, however large it is.
COARSE_BITS = 2048
#: The fewest bits of a whole document's parity.
FINE_BITS = 512
#: Pairs that a task holds at once.
PAIRS_AT_ONCE = 1 << 15
#: Text whose n-grams a task holds at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18


def ngram_sets(data: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, by ascending hash, and their offsets. A text with
    fewer words has them all as its only n-gram; one without words has none."""
    words = split_words(lower_ascii(data), at)
    size = np.diff(words.first)
    count = np.where(size > 0, np.maximum(size - n + 1, 1), 0)
    start = ragged(words.first[:-1], count)
    text = np.repeat(np.arange(len(size)), count)
    grams = Fingerprints(words.hash).spans(start, np.minimum(start + n, words.first[1:][text]))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(size) + 1))


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper sizes of classes such that linked sets lie in one class or in neighbouring ones;
    the most n-grams that two linked sets of up to that size differ in; and spare blocks."""
    upper = [1]
    while upper[-1] < 1 << 40:
        upper.append(max(upper[-1] + 1, int(upper[-1] * max(1.3, 101 / percent))))
    sizes = np.array(upper)
    differ = 2 * sizes * (100 - percent) // (100 + percent)
    return sizes, differ, differ // 8 + 1


def block_keys(grams: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for the blocks of each text. The smallest blocks, first of all those without
    n-grams, are left out as far as the spare blocks make up for them. Of two linked texts,
    the one that leaves out more still has a shared block left, and the other has it too."""
    sizes, differ, spare = size_classes(percent)
    n = np.diff(at)
    own = np.searchsorted(sizes, n)
    texts, keys = [], []
    for step in (0, 1):
        level = own + step
        use = np.flatnonzero((differ[level] > 0) & (n > 0) & ((step == 0) | (100 * n // percent > sizes[own])))
        blocks = (differ + 1 + spare)[level[use]]
        begin = np.cumsum(blocks) - blocks
        place = ragged(at[:-1][use], n[use])
        row = np.repeat(np.arange(len(use)), n[use])
        cell = begin[row] + (mix(grams[place] ^ np.uint64(77)) % blocks[row].astype(np.uint64)).astype(np.int64)
        total = np.zeros(blocks.sum(), np.uint64)
        np.add.at(total, cell, mix(grams[place] ^ np.uint64(99)))
        held = np.bincount(cell, minlength=len(total))
        row = np.repeat(np.arange(len(use)), blocks)
        least = np.zeros(len(use), np.int64)
        for size in (1, 2, 3):
            least[np.bincount(row, held < size, len(use)) <= spare[level[use]]] = size
        keep = held >= least[row]
        name = (level[use][row].astype(np.uint64) << np.uint64(48)) + (np.arange(len(total)) - begin[row]).astype(np.uint64)
        texts.append(use[row[keep]])
        keys.append(mix(total + mix(name))[keep])
    return np.concatenate(texts), np.concatenate(keys).view(np.int64)


def parities(grams: np.ndarray, at: np.ndarray, bits: np.ndarray) -> pa.Array:
    """Whether the number of n-grams is odd, for each of `bits` groups of columns of a text;
    `bits` are powers of two. An n-gram that only one of two sets has changes one bit, so
    the sets differ in at least as many n-grams as their parities do in bits."""
    size, begin = np.diff(at), np.cumsum(bits) - bits
    cell = np.repeat(begin, size) + (grams & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=bits.sum()) & 1).astype(bool)
    ends = (np.append(begin, bits.sum()) // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer(ends), pa.py_buffer(np.packbits(odd, bitorder="little"))])


def differing_bits(x: bytes, y: bytes) -> int:
    """Bits in which two parities differ; the longer one is folded to the length of the other."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def _sizes(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, number of n-grams, two sums that tell sets apart, and the parities of the set:
    one with a bit or more for each n-gram, and a coarse one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, size=SLICE_BYTES):
            grams, first = ngram_sets(data, at, n)
            sums = (np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[first]).view(np.int64)
                    for x in (grams, mix(grams ^ np.uint64(55))))
            coarse = np.full(len(first) - 1, COARSE_BITS)
            fine = 1 << np.ceil(np.log2(np.maximum(np.diff(first), FINE_BITS))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)), *map(pa.array, sums),
                                              parities(grams, first, fine), parities(grams, first, coarse)],
                                             names=["doc_id", "n_shingles", "a", "b", "parity", "coarse"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, a long, b long, parity binary, coarse binary")


def shared_blocks(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(key, doc, pivot): each block that several documents share, with a smaller document
    for all but the smallest. Documents read together are matched there and then, and only
    the smallest of them goes on to meet those of other tasks."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, size=SLICE_BYTES):
            text, key = block_keys(*ngram_sets(data, at, n), percent)
            doc = rows.column("doc_id").cast(pa.int64()).to_numpy()[text]
            doc, key, pivot = _with_pivot(doc, key)
            to = np.where(doc == pivot, key, mix((key ^ doc).view(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (to, key, doc, pivot))], names=["to", "key", "doc", "pivot"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by key and document: a key's first document is its smallest, and all that a
        # batch needs to know of those before it.
        last_key, last_pivot = None, None
        for batch in batches:
            key, doc, pivot = (c.to_numpy() for c in batch.columns)
            alone = np.flatnonzero(doc == pivot)
            if len(alone):
                _, _, smallest = _with_pivot(doc[alone], key[alone])
                if key[alone[0]] == last_key:
                    smallest[key[alone] == last_key] = last_pivot
                last_key, last_pivot = key[alone[-1]], smallest[-1]
                pivot = pivot.copy()
                pivot[alone] = smallest
            yield pa.RecordBatch.from_arrays([pa.array(c[doc != pivot]) for c in (key, doc, pivot)], names=["key", "doc", "pivot"])

    return (docs.mapInArrow(keys, "to long, key long, doc long, pivot long").repartition("to")
            .select("key", "doc", "pivot").sortWithinPartitions("key", "doc").mapInArrow(meet, "key long, doc long, pivot long"))


def _with_pivot(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by key, with the smallest document of each key."""
    order = np.lexsort((doc, key))
    doc, key = doc[order], key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return doc, key, np.repeat(doc[first], np.diff(np.append(first, len(key))))


def can_link(n: np.ndarray, other_n: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least `differ` n-grams can be similar enough."""
    most = (n + other_n - differ) // 2
    return 100 * most >= percent * (n + other_n - most)


def possible_pairs(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can link by their sizes and parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, other_n = (batch.column(c).to_numpy() for c in ("n", "other_n"))
            differ = np.array([differing_bits(x.as_py(), y.as_py()) for x, y in
                               zip(batch.column("parity"), batch.column("other_parity"), strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(can_link(n, other_n, differ, percent)))

    sets = sizes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), "parity")
    numbers = sets.select("a", "n")
    low, high = F.least("n", "other_n"), F.greatest("n", "other_n")
    near = pairs.join(numbers.toDF("b", "other_n"), "b").join(numbers, "a").where(low * 100 >= high * percent)
    return (near.join(sets.select(F.col("a").alias("b"), F.col("parity").alias("other_parity")), "b").join(sets.drop("n"), "a")
            .select("a", "b", "n", "other_n", "parity", "other_parity").mapInArrow(run, "a long, b long"))


def linked_pairs(spark: SparkSession, docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are similar enough."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, size=SLICE_BYTES):
            grams, first = ngram_sets(data, at, n)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(first.astype(np.int32), grams.view(np.int64))],
                                             names=["id", "grams"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    grams = choose_rows(spark, docs.select("doc_id", "text"), ids).mapInArrow(sets, "id long, grams array<long>")
    both = (pairs.join(grams.select(F.col("id").alias("b"), F.col("grams").alias("other")), "b")
            .join(grams.select(F.col("id").alias("a"), "grams"), "a"))
    overlap = F.size(F.array_intersect("grams", "other"))
    return (both.select("a", "b", overlap.alias("overlap"), (F.size("grams") + F.size("other")).alias("sizes"))
            .where(F.col("overlap") * 100 >= percent * (F.col("sizes") - F.col("overlap"))).select("a", "b"))


def unsettled_pairs(blocks: DataFrame, sizes: DataFrame, components: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b) that share a block, lie in different components and can link: each
    document outside the block's largest component is held against those of other ones, and
    only pairs within the bounds leave the task; with `closest`, one for each document and
    block at most. Of blocks with the same documents, one is enough."""
    members = (blocks.select("key", "doc").union(blocks.select("key", F.col("pivot").alias("doc"))).distinct()
               .join(components.select(F.col("node").alias("doc"), "component"), "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    mixed = (members.groupBy("key", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("docs")).groupBy("key")
             .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"),
                  F.bit_xor("docs").alias("docs"))
             .where("parts > 1 and n > 2").groupBy("docs", "n").agg(F.min(F.struct("key", "main")).alias("block")).select("block.*"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by("key")
        key, doc, component, main, n = (table[c].to_numpy() for c in ("key", "doc", "component", "main", "n"))
        parity = np.frombuffer(b"".join(table["coarse"].to_pylist()), np.uint64).reshape(-1, COARSE_BITS // 64)
        del table, rows
        first = np.searchsorted(key, key)
        size = np.searchsorted(key, key, "right") - first
        outside = np.flatnonzero(component != main)
        load = np.cumsum(size[outside])
        while len(outside):
            take = max(1, int(np.searchsorted(load, load[0] - size[outside[0]] + PAIRS_AT_ONCE)))
            x = np.repeat(outside[:take], size[outside[:take]])
            y = ragged(first[outside[:take]], size[outside[:take]])
            outside, load = outside[take:], load[take:]
            fit = ((component[x] != component[y]) & ((component[y] == main[y]) | (x < y))
                   & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])))
            x, y = x[fit], y[fit]
            differ = np.bitwise_count(parity[x] ^ parity[y]).sum(1, dtype=np.int64)
            fit = np.flatnonzero(can_link(n[x], n[y], differ, percent))
            if closest and len(fit):
                fit = fit[np.lexsort((differ[fit] - n[x[fit]] - n[y[fit]], x[fit]))]
                fit = fit[np.concatenate([[True], x[fit][1:] != x[fit][:-1]])]
            pairs = np.unique(np.stack([np.maximum(doc[x[fit]], doc[y[fit]]), np.minimum(doc[x[fit]], doc[y[fit]])]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    sizes = sizes.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "coarse")
    return (members.join(mixed, "key").join(sizes, "doc").select("key", "doc", "component", "main", "n", "coarse")
            .repartition("key").mapInArrow(match, "a long, b long").distinct())


def similar_documents(spark: SparkSession, docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """doc_id, number of distinct n-grams and component of each document: the smallest
    doc_id that links lead to. Two documents link when the n-grams they share are at least
    `percent` of those that either has.

    A null or blank text has no n-grams and links with nothing. A document without id is a
    component without id."""
    sizes = cut_lineage(spark, _sizes(docs, n))
    same = ["n_shingles", "a", "b"]
    first = cut_lineage(spark, sizes.drop("parity", "coarse").where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    reps = choose_rows(spark, docs.select("doc_id", "text"), first.where("first is not null").select(F.col("first").alias("doc_id")))
    blocks = cut_lineage(spark, shared_blocks(reps, n, percent))
    sets = sizes.join(first, F.col("doc_id") == F.col("first"), "left_semi")
    pairs = blocks.select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = cut_lineage(spark, possible_pairs(pairs, sets, percent))
    links = cut_lineage(spark, linked_pairs(spark, docs, pairs, n, percent))
    components = connected_components(spark, links)
    for closest in (True, False):
        rest = cut_lineage(spark, possible_pairs(unsettled_pairs(blocks, sets, components, percent, closest), sets, percent))
        if rest.isEmpty():
            continue
        links = links.union(cut_lineage(spark, linked_pairs(spark, docs, rest, n, percent)))
        components = connected_components(spark, links)
    return (sizes.drop("parity", "coarse").join(first, same, "left").join(components.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def drop_similar(spark: SparkSession, docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The first document of each component, with all columns."""
    later = similar_documents(spark, docs, n, percent).where("doc_id != component_id").select("doc_id")
    return choose_rows(spark, docs, later, "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near copies among all documents: 85 % of four-word shingles shared."""
    return similar_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), n=4, percent=85)
