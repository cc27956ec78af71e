"""Toxicity scores from abusive terms, also when misspelled, and from how they are used.

The lexicon is learned from labelled documents. Its trie, intersected with the Levenshtein
automaton of one edit, becomes a table-driven automaton that reads all words of a slice of
texts side by side. Terms between quotation marks count apart from direct abuse.

The lexicon holds at most ``MAX_TERMS`` terms, the most frequent ones in toxic documents;
abuse made up of rarer words alone is not found."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.words import NOT_ALPHANUMERIC, Words, hash_words, lower_ascii, split_words, text_bytes, text_slices

#: Labelled documents to learn from at most (the first by a hash of their id).
MAX_LABELLED = 20_000
#: Terms are stems of at least this many letters, held by this share of the toxic documents,
#: in so many toxic documents for each clean one; the most frequent are taken.
MIN_LETTERS, MAX_LETTERS, MIN_SHARE, MIN_RATIO, MAX_TERMS = 4, 12, 0.01, 5, 200
#: Shorter terms, when misspelled, must be the whole word, or its plural.
MIN_STEM_LETTERS = 6
#: Words this close to a term are ordinary ones if so many clean labelled documents hold them.
MIN_CLEAN = 2
#: Bytes on each side of a term in which quotation marks are looked for.
CONTEXT = 40
QUOTES = np.frombuffer("\"“”„«»".encode(), np.uint8)
THRESHOLD = 0.7
EXACT, FUZZY = 1, 2
SCHEMA = "doc_id long, score double"


class Model(NamedTuple):
    #: Next state by state and byte class; state 0 is dead, state 1 is the start.
    table: np.ndarray
    byte_class: np.ndarray
    #: By state: 0, EXACT or FUZZY.
    accepts: np.ndarray
    weights: np.ndarray
    #: Sorted hashes of ordinary words that are one edit away from a term.
    ordinary: np.ndarray


def build_automaton(terms: list[str], as_spelled: Collection[str] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table, byte classes and accepting states of the automaton that finds the words that
    begin with a term, or with a term one edit away unless it is in `as_spelled`."""
    children: list[dict[int, int]] = [{}]
    ends, fuzzy, stems = [False], [True], set()
    plurals = {f"{term}s": term for term in terms if len(term) < MIN_STEM_LETTERS}
    for term in sorted({*terms, *plurals}):
        node, spelled = 0, plurals.get(term, term)
        for byte in term.encode():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(False)
                fuzzy.append(False)
            node = children[node][byte]
            fuzzy[node] |= len(spelled) >= MIN_LETTERS and spelled not in as_spelled
        ends[node] = True
        if len(term) >= MIN_STEM_LETTERS and term not in plurals:
            stems.add(node)

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        skipped = {(to, 1) for node, edits in places if not edits for to in children[node].values() if fuzzy[to]}
        found = places | skipped
        return frozenset((n, e) for n, e in found if not (e and (n, 0) in found))

    letters = sorted({byte for edges in children for byte in edges})
    byte_class = np.zeros(256, np.int64)
    byte_class[letters] = np.arange(1, len(letters) + 1)
    numbers, queue, table, accepts = {closed({(0, 0)}): 1}, [closed({(0, 0)})], [[0] * (len(letters) + 1)], [0]
    for state in queue:
        kind = EXACT if any(ends[n] and not e for n, e in state) else FUZZY if any(ends[n] and fuzzy[n] for n, _ in state) else 0
        row = []
        for byte in (-1, *letters):
            if kind == EXACT:
                row.append(numbers[state])
                continue
            to = {(children[n][byte], e) for n, e in state if byte in children[n] and (not e or fuzzy[children[n][byte]])}
            for n, e in state:
                if not e:
                    to |= {(n, 1)} if fuzzy[n] else set()
                    to |= {(child, 1) for child in children[n].values() if fuzzy[child]}
            if kind == FUZZY:
                to |= {(n, 1) for n, _ in state if n in stems and fuzzy[n]}
            new = closed(to)
            if new and new not in numbers:
                numbers[new] = len(numbers) + 1
                queue.append(new)
            row.append(numbers.get(new, 0))
        table.append(row)
        accepts.append(kind)
    return np.array(table, np.int32), byte_class, np.array(accepts, np.int8)


def _match(model: Model, data: np.ndarray, words: Words) -> np.ndarray:
    """By word: 0, EXACT or FUZZY."""
    state = np.ones(len(words.start), np.int32)
    alive, place = np.arange(len(state)), words.start.copy()
    while len(alive):
        state[alive] = model.table[state[alive], model.byte_class[data[place]]]
        place += 1
        on = (state[alive] > 0) & (place < words.end[alive]) & (model.accepts[state[alive]] != EXACT)
        alive, place = alive[on], place[on]
    kind = model.accepts[state]
    fuzzy = np.flatnonzero(kind == FUZZY)
    kind[fuzzy[np.isin(words.hash[fuzzy], model.ordinary)]] = 0
    return kind


def _features(model: Model, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """By text: whether it has exact and misspelled terms outside quotation marks, and such
    terms inside them, each as 0, 1 or 2 (several)."""
    data = lower_ascii(data)
    words = split_words(data, at, NOT_ALPHANUMERIC)
    kind = _match(model, data, words)
    hits = np.flatnonzero(kind)
    text = np.searchsorted(words.first, hits, "right") - 1
    marks = np.concatenate([[0], np.cumsum(np.isin(data, QUOTES[:1]) | (np.isin(data, QUOTES[1:]) & (data < 0xC0) & (data > 0x98)))])
    start, end = words.start[hits], words.end[hits]
    before = marks[start] - marks[np.maximum(at[text], start - CONTEXT)]
    after = marks[np.minimum(at[text + 1], end + CONTEXT)] - marks[end]
    column = (kind[hits] == FUZZY) + 2 * ((before > 0) & (after > 0))
    counts = np.bincount(text * 4 + column, minlength=4 * (len(at) - 1)).reshape(-1, 4)
    return np.minimum(counts, 2)


def _scores(model: Model, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(model.weights[0] + _features(model, data, at) @ model.weights[1:])))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, n): how many toxic documents and how many in all hold each word."""
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    return (labelled.select("toxic", F.explode(words).alias("word")).where("word != ''")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))


def _lexicon(labelled: DataFrame) -> Model:
    """A model without weights. Words one edit away from a term that several clean documents
    hold are ordinary. Terms with too many other such words must be spelled as they are."""
    terms = _terms(labelled)
    model = Model(*build_automaton(list(terms)), np.zeros(5), np.zeros(0, np.uint64))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "word"):
            yield rows.filter(pa.array(_features(model, data, at)[:, 1] > 0))

    clean = F.col("n") - F.col("toxic")
    words = (_word_counts(labelled).where((clean > 0) & (F.col("toxic") < MIN_RATIO * clean))
             .select("word", clean.alias("clean")).mapInArrow(near, "word string, clean long").collect())
    data, at = text_bytes(pa.array([row.word for row in words if row.clean < MIN_CLEAN], pa.string()))
    as_spelled = {term for term, toxic in terms.items()
                  if MIN_RATIO * _features(Model(*build_automaton([term]), *model[3:]), data, at)[:, 1].sum() > toxic}
    table, byte_class, accepts = build_automaton(list(terms), as_spelled)
    ordinary = np.sort(hash_words([row.word for row in words if row.clean >= MIN_CLEAN]))
    return Model(table, byte_class, accepts, np.zeros(5), ordinary)


def _terms(labelled: DataFrame) -> dict[str, int]:
    """Stems that set toxic documents apart, none of which begins with another, and how often
    toxic documents hold them."""
    toxic = F.sum("toxic")
    words = _word_counts(labelled).where(F.length("word") >= MIN_LETTERS)
    n_toxic = labelled.agg(toxic).first()[0] or 0
    stems = (words.select("toxic", "n", F.explode(F.sequence(F.lit(MIN_LETTERS), F.least(F.length("word"), F.lit(MAX_LETTERS)))).alias("k"), "word")
             .groupBy(F.expr("substring(word, 1, k)").alias("stem")).agg(toxic.alias("toxic"), F.sum("n").alias("n"))
             .where((F.col("toxic") >= max(3.0, MIN_SHARE * n_toxic)) & (F.col("toxic") >= MIN_RATIO * (F.col("n") - F.col("toxic"))))
             .orderBy(F.desc("toxic"), "stem").limit(MAX_TERMS * MAX_LETTERS))
    counts = {row.stem: row.toxic for row in stems.collect()}
    terms: list[str] = []
    for stem in sorted(counts, key=lambda s: (-counts[s], len(s), s)):
        longer = [s for s in counts if s.startswith(stem) and counts[s] >= 0.9 * counts[stem]]
        best = max(longer, key=lambda s: (len(s), s))
        if not any(best.startswith(t) or t.startswith(best) for t in terms):
            terms.append(best)
    return {term: counts[term] for term in terms[:MAX_TERMS]}


def _fit(rows: list[tuple[list[int], int, int]]) -> np.ndarray:
    """Logistic weights, by Newton's method, for (features, toxic documents, documents). A
    misspelled term weighs as much as another: labelled documents may hold too few to tell."""
    tied = np.array([[1, 0, 0], [0, 1, 0], [0, 1, 0], [0, 0, 1], [0, 0, 1]], float)
    x = np.array([[1, *features] for features, _, _ in rows], float).reshape(-1, 5) @ tied
    toxic, n = (np.array([r[i] for r in rows], float) for i in (1, 2))
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + ridge, x.T @ (toxic - n * p) - ridge @ weights)
    return tied @ weights


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents outside the held-out third. Without any toxic
    ones it scores every text low."""
    labels = (labels.where("doc_id is not null and toxic is not null and not " + HELD_OUT)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    plain = _lexicon(labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_features(plain, data, at).tolist(), pa.list_(pa.int32())),
                                              rows.column("toxic").cast(pa.int32())], names=["features", "toxic"])

    table = (labelled.mapInArrow(count, "features array<int>, toxic int").groupBy("features")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("features").collect())
    return plain._replace(weights=_fit([(r.features, r.toxic, r.n) for r in table] or [([0] * 4, 0, 1)]))


#: The third of the documents that is kept for judging the scores.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)"


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and the chance that the document is toxic; a null or empty text scores low."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(_scores(model, data, at))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs`, with all columns, whose texts score below the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            yield rows.filter(pa.array(_scores(model, data, at) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
