"""Token alignment against a brute-force version, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volumecast.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with white space, marks, special tokens and characters of several lengths."""
    rng = random.Random(3)
    parts = ["the", "house", "été", "Straße", "12345", "日本語", "x=1;", "don't", "🙂", "<s>", "<|endoftext|>", "a b", "　", "!!", "=" * 40]
    made = ["".join(rng.choice(parts) + rng.choice([" ", " ", " ", "  ", "\n", "\t ", ""]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n\n", "  two  spaces ", "one▁mark", "\0", "a" * 5000, *made, *made[:5]]


def expected(texts, byte_level, pieces):
    """Encode whole texts and walk through both token lists side by side."""
    first = Tokenizer.from_str(byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    names = token_alignment.load_encoder(byte_level, pieces)
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        size_a, size_b = [names.first_bytes[i] for i in a], [names.second_bytes[i] for i in b]
        if text and not b"".join(size_a) == b"".join(size_b) == (" " + text).encode():
            a, b = [], []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            n, m = len(size_a[i]), len(size_b[j])
            i, j = i + 1, j + 1
            while n != m:
                if n < m:
                    left.append(a[i])
                    n, i = n + len(size_a[i]), i + 1
                else:
                    right.append(b[j])
                    m, j = m + len(size_b[j]), j + 1
            groups.append((left, right))
        links = Counter()
        for left, right in groups:
            for x, n in Counter(left).items():
                for y, m in Counter(right).items():
                    links[x, y] += n * m
        held.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    out = []
    for n_a, n_b, groups, links in rows:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
                    sum(n * held[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("max_pairs", [10**6, 0])
def test_alignment_matches_a_walk_through_whole_texts(spark, files, texts, max_pairs):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, pair string, row string")
    got = token_alignment.align_documents(spark, docs, *files, max_pairs=max_pairs)
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, *files)
    assert token_alignment.align_documents(spark, docs.where("false"), *files, max_pairs=max_pairs).isEmpty()


def test_texts_are_read_and_encoded_once(spark, files):
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(20)], "doc_id long, text string")
    token_alignment.align_documents(spark, docs.withColumn("text", F.udf(read)("text")), *files).collect()
    assert reads.value == 20


def test_a_very_long_run_is_not_expanded_into_all_pairs(spark, files):
    docs = spark.createDataFrame([(1, "ab" * 400_000), (None, "-" * 300_001)], "doc_id long, text string")
    rows = token_alignment.align_documents(spark, docs, *files).collect()
    assert all(r.n_links >= r.n_groups > 0 and r.count_sum >= r.n_links for r in rows)


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_pair_index_gives_every_pair_its_own_slot(n):
    pairs = np.random.default_rng(1).choice(10**9, n, replace=False)
    index = token_alignment.PairIndex(pairs)
    assert sorted(index.slots(pairs)) == list(range(n))
    with pytest.raises(KeyError):
        index.slots(np.array([10**9 + 1]))
