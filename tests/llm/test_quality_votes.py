"""Quality votes: neighbours against plain loops, accuracy on held-out documents, odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from volumecast.llm import quality_votes as qv

SCHEMA = "doc_id long, text string, quality int, vector string"


def test_votes_match_a_plain_search():
    rng = np.random.default_rng(4)
    model = qv.Model(np.zeros((1, 1)), rng.normal(size=(300, qv.DIMENSIONS)), rng.integers(0, 2, 300).astype(float))
    model.vectors[:] /= np.linalg.norm(model.vectors, axis=1, keepdims=True)
    for query in rng.normal(size=(20, qv.DIMENSIONS)):
        query /= np.linalg.norm(query)
        near = sorted(((float(query @ v), label) for v, label in zip(model.vectors, model.labels)), reverse=True)[:qv.NEIGHBOURS]
        weights = [max(c, 0) ** qv.SHARPNESS for c, _ in near]
        want = sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights)
        assert abs(qv.vote(model, query[None])[0] - want) < 1e-9


def test_trigrams_match_a_count_of_each_text():
    texts = ["abcab", "", "ab", "été!", "abcabc"]
    raw = [t.encode() for t in texts]
    at = np.cumsum([0, *map(len, raw)])
    together = qv.trigrams(np.frombuffer(b"".join(raw), np.uint8), at)
    assert [round(np.expm1(row).sum()) for row in together] == [max(0, len(b) - 2) for b in raw]
    for row, b in zip(together, raw):
        assert np.array_equal(row, qv.trigrams(np.frombuffer(b, np.uint8), np.array([0, len(b)]))[0])


def test_held_out_documents_are_told_apart(spark):
    """Made-up prose, and made-up junk in capitals or with stammered words."""
    rng = random.Random(8)
    words = ["river", "garden", "stone", "window", "letter", "morning", "carried", "quiet", "between", "seldom"]
    rows = [(None, "no id", 1, "x"), (10_000, None, None, "x"), (10_001, "", 0, "x"), (10_002, "long " * 200_000, None, "x")]
    for i in range(400):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 4 == 0:
            text = [w.upper() + "!!" for w in text] if i % 8 else [w for w in text[:6] for _ in range(9)]
        rows.append((i, " ".join(text), int(i % 4 != 0), "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = qv.train(docs, docs.select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in qv.score_quality(spark, docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held = [r.doc_id for r in docs.where(F.expr(qv.HELD_OUT) & (F.col("doc_id") < 400)).collect()]
    assert len(held) > 40 and all((got[i] >= qv.THRESHOLD) == (i % 4 != 0) for i in held)
    empty = docs.where("false")
    assert qv.score_quality(spark, empty, qv.train(empty, empty)).isEmpty()
    assert {r.score for r in qv.score_quality(spark, docs, qv.train(docs, empty)).collect()} == {0.5}
