"""The corpus operators against brute-force versions, on small made-up texts."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from volumecast.llm import (copied_passages, decontamination, exact_copies, language_model, license_scan, ngram_join,
                            piece_tokens, repeated_strings, toxicity, url_rules)

SCHEMA = "doc_id long, text string, key string, n long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    for i in range(20):
        edited = made[i].split()
        edited[len(edited) // 2] = "other"
        made += [made[i], " ".join(edited), made[i] + "\n" + made[i + 1][:700]]
    return dict(enumerate([None, "", " \n", "one", "two  words", "a" * 2000, *made]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id(spark, docs, texts, empty):
    last = {}
    for i, text in texts.items():
        last[text or ""] = max(i, last.get(text or "", i))
    rows = exact_copies.mark_copies(docs, exact_copies.index_documents(spark, docs)).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {i: last[t or ""] for i, t in texts.items()}
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
    kept = exact_copies.drop_copies(spark, docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values()) and kept.columns == docs.columns
    assert exact_copies.drop_copies(spark, empty).isEmpty()


def test_digest_index_appends_only_new_texts(spark, docs, tmp_path):
    index = exact_copies.DigestIndex(spark, str(tmp_path / "index"), 4)
    index.add(docs.where("doc_id < 40"))
    first = index.read().count()
    index.add(docs.where("doc_id < 40"))
    assert index.read().count() == first
    again = exact_copies.DigestIndex(spark, str(tmp_path / "index"), 4)
    again.add(docs)
    assert again.read().count() == docs.select(exact_copies.text_digest()).distinct().count()


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (2, 60)])
def test_similar_documents_match_all_pairs(spark, docs, texts, empty, n, percent):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    parent = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = {k: new if v == old else v for k, v in parent.items()}
    rows = ngram_join.similar_documents(spark, docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), parent[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(spark, empty).isEmpty()


def test_repeated_strings_match_a_count_of_all_strings(docs, texts, empty):
    size = 40
    raw = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[j:j + size] for b in raw.values() for j in range(len(b) - size + 1))
    expected = {}
    for i, b in raw.items():
        gone = {k for j in range(len(b) - size + 1) if counts[b[j:j + size]] > 1 for k in range(j, j + size)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        expected[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    rows = repeated_strings.remove_repeated_strings(docs, size, 16).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert repeated_strings.remove_repeated_strings(empty).isEmpty()


def test_copied_passages_stay_in_the_first_document(docs, texts):
    seen, expected = {}, {}
    for i, text in texts.items():
        w = words(text)
        gone = {k for j in range(len(w) - 12) if seen.setdefault(tuple(w[j:j + 13]), i) < i for k in range(j, j + 13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in copied_passages.remove_copied_passages(docs).collect()} == expected


def test_tokens_decode_to_the_text(docs, texts):
    model = piece_tokens.load_pieces(piece_tokens.default_model())
    rows = piece_tokens.tokenize(docs, model).collect()
    assert len(rows) == len(texts) and all(r.round_trip for r in rows)
    assert all(bool(r.tokens) == bool(texts[r.doc_id]) for r in rows)


def test_pieces_are_the_likeliest():
    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.5), ("ab", -4.0), ("▁a", -2.2), ("ba", -2.1), ("", 0.0)]
    model = piece_tokens.build_pieces(pieces + [("", 0.0)] * 256, list(range(7, 263)))
    data, at = np.frombuffer(b" abba", np.uint8), np.array([0, 5])
    ids, _ = piece_tokens.best_pieces(model, data, at)
    assert [pieces[i][0] for i in ids] == ["▁a", "b", "ba"]


def test_benchmark_passages_are_found_with_a_replaced_word(spark, empty):
    rng = random.Random(1)
    item = [f"q{i}" for i in range(30)]
    changed = [*item[:14], "different", *item[15:]]
    noise = [f"n{rng.randint(0, 50)}" for _ in range(200)]
    rows = [(1, " ".join(noise + item)), (2, " ".join(changed + noise)), (3, " ".join(noise)), (4, None), (5, " ".join(item[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, ""), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.drop_leaks(spark, docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(empty, benchmark).isEmpty()


def test_benchmark_passages_are_found_wherever_words_are_replaced(spark):
    """Made-up items of 15 words with any two replaced, and of 16 with any four, also where
    the document begins or ends with the passage."""
    for size, replaced in ((15, 2), (16, 4)):
        item = [f"q{i}" for i in range(size)]
        cases = list(itertools.combinations(range(size), replaced))
        rows = [(k, " ".join(["before"] * (k % 3) + ["x" if i in case else w for i, w in enumerate(item)] + ["after"] * (k % 2)))
                for k, case in enumerate(cases)]
        benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
        found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
        assert {(r.doc_id, r.n_words) for r in found} == {(k, size - replaced) for k in range(len(cases))}


def test_benchmark_passages_are_found_whatever_lies_between(spark):
    """Made-up passages: two copied stretches far apart, one with other words that agree
    around it, and words that agree too rarely."""
    item = [f"q{i}" for i in range(60)]
    keep = [{*range(20), *range(40, 60)}, {0, 3, *range(20, 34), 50}, {*range(0, 60, 2), 1, 3, 5}]
    rows = [(k, " ".join(["before", *(w if i in places else "x" for i, w in enumerate(item))])) for k, places in enumerate(keep)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.n_words, r.start) for r in found} == {(0, 20, 1), (1, 14, 21)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    """Made-up questions of four and ten words."""
    rows = [(1, "so who wrote this book then"), (2, "who wrote that book"), (3, "A b c d e f g h i j"), (4, "a b c d e f g h i"), (5, "")]
    benchmark = spark.createDataFrame([(7, "Who wrote this book"), (8, "a b c d e f g h i j"), (9, " ")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_words, r.start) for r in found} == {(1, 7, 4, 1), (3, 8, 10, 0)}


def test_licences_are_named_and_quoted(spark):
    rows = [(1, "Foo. Released under the MIT License."), (2, "the Apache license, and the mit-license"), (3, None), (4, "the the license mit")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].labels, found[1].score) == (1, 4, "mit", 1.0)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 1, 5, "apache,mit")
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")
    assert (found[4].n_base, found[4].score) == (0, 0.0)


def test_rules_and_aliases_decide_on_urls(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://A.example.org/es/1?x", None), (2, "https://x.com/de/2", ""), (3, "http://alias.net/a", link.format("http://x.com/de/2")),
            (4, "http://other.net/b", link.format("/c")), (5, None, "x"), (6, "no address", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(spark, pages).collect()}
    assert found == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.com", "/de/2", "com/de/", "block"),
                     3: ("alias.net", "/a", None, "block"), 4: ("other.net", "/b", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    """Made-up texts in two languages without common words."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices([f"{'ab'[i % 2]}{k}" for k in range(30)], k=60))) for i in range(200)] + [(200, None)]
    found = language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == 201 and {r.doc_id for r in held_out} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert next(r.n_tokens for r in found if r.doc_id == 200) == 1


def test_toxicity_on_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = toxicity.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_toxic_terms_match_with_one_edit():
    table, byte_class, accepts = toxicity.build_automaton(["horrid", "bad"])

    def kind(word):
        state = 1
        for byte in word.encode():
            state = table[state, byte_class[byte]]
        return accepts[state]

    assert [kind(w) for w in ("horrid", "horridly", "hxrrid", "horid", "horrrid", "bad", "bed", "xorrid", "hxrxid")] == [1, 1, 2, 2, 2, 1, 0, 2, 0]


def test_misspelled_short_terms_make_a_text_toxic(spark):
    """Made-up texts: abuse with one edit in each term, and ordinary words close to terms."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model = toxicity.train(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    rows = [(1, "You idi0t, you morron."), (2, "What klowns, and what drash."), (3, "The oron and the summer."), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {3, 4}


def test_toxicity_without_labels(spark, docs, empty):
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.score_documents(empty, model).agg(F.count("*")).first()[0] == 0
