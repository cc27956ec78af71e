"""Importance resampling and its sort against plain Python, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from volumecast.llm import importance_resampling as ir


def features(text):
    return [crc32(w) % ir.BUCKETS for w in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())]


def expected(docs, target, percent):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [d for _, d in docs]), (t, target)):
        for text in texts:
            counts.update(features(text))
    n_s, n_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        f = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, some of them like the target, and odd ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)] + ["É", "Straße", "x-y"]
    made = [" ".join(rng.choices(words[rng.randrange(0, 150):], k=rng.randint(1, 120))) for _ in range(400)]
    return [None, "", " \n", "word " * 20, "word " * 19, "a" * 300_000, *made]


@pytest.mark.parametrize("percent", [10, 100])
def test_draw_matches_plain_python(spark, texts, percent):
    docs = [(i * 37 - 5000, t) for i, t in enumerate(texts)]
    target = [None, "w190 w191 w192 É straße", "w180"]
    got = ir.resample(spark, spark.createDataFrame([(i, t, 1, "b") for i, t in docs], "doc_id long, text string, rank int, block string"),
                      spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(tuple, got.collect())) == expected(docs, target, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert ir.resample(spark, empty, empty).isEmpty()
    rows = spark.createDataFrame([(None, "w " * 30)] * 3 + [(5, "v " * 30)] * 4, schema)
    assert sorted(r.rank for r in ir.resample(spark, rows, empty, 100).collect()) == list(range(1, 8))


def test_radix_sort_orders_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ir, "BLOCK_ROWS", 16)
    rng = random.Random(2)
    rows = [(rng.choice([0, 7, 300, 2**40]), rng.getrandbits(63)) for _ in range(500)]
    got = ir.radix_sort(spark, spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r.rank for r in got] == list(range(1, 501))
