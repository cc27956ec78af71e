"""Aliases of the url filter and the digest index over several batches, on made-up rows."""

import itertools
from urllib.parse import urldefrag, urljoin, urlsplit

import pytest
from pyspark.sql import functions as F

from volumecast.llm import exact_copies, url_rules
from volumecast.llm.storage import shared_folder

PAGES = "page_id long, url string, html string"


def canonical(link):
    return f"<link rel='canonical' href='{link}'>"


def test_links_resolve_like_the_standard_library(spark):
    bases = ["http://Site.com", "http://site.com/", "https://site.com/dir/page?x=1", "http://site.com/dir/sub/#top"]
    links = ["q", "./q", "../q", "../../../q", "a/./b/../c?k=/../v", "/q/r", "/q/../s/", "..", ".", "sub/..", "?id=2", "#part",
             "//OTHER.com/x?y#z", "https://Third.com", "http://third.com/a?b=http://c.com/", "mailto:someone", "/q?to=http://x.com"]
    rows = [(i, base, canonical(link), link) for i, (base, link) in enumerate(itertools.product(bases, links))]

    def address(url):
        parts = urlsplit(urldefrag(url)[0])
        return parts.netloc.lower() + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")

    expected = {(address(base), address(urljoin(base, link))) for _, base, _, link in rows if not link.startswith(("mailto:", "#"))}
    edges = url_rules.alias_edges(spark.createDataFrame(rows, PAGES + ", link string")).where("b is not null")
    assert {(r.a, r.b) for r in edges.collect()} == expected


def test_only_true_aliases_share_a_verdict(spark):
    rows = [(1, "http://shop.net/view?id=1", canonical("http://x.com/de/1")), (2, "http://shop.net/view?id=2", None),
            (3, "http://x.com/de/1", None), (4, "http://y.com/de/dir/p", None), (5, "http://z.net/dir/p", canonical("//Y.COM/de/q")),
            (6, None, canonical("http://x.com/de/1")), (7, None, None), (8, "http://both.net/", canonical("http://x.com/de/1")),
            (9, "http://both.net", canonical("http://good.org/")), (2, "http://shop.net/view?id=2", None)]
    found = url_rules.filter_urls(spark, spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    # Page 9 joins the blocked pages with an allowed one, and allow goes first; own rules still decide.
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow",
                                                     7: "allow", 8: "allow", 9: "allow"}
    without = [r for r in rows if r[0] != 9]
    found = url_rules.filter_urls(spark, spark.createDataFrame(without, PAGES)).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 3, 4, 5, 8}
    assert url_rules.filter_urls(spark, spark.createDataFrame([], PAGES)).count() == 0


def test_index_covers_all_batches(spark):
    batches = [[(1, "a"), (5, "b"), (2, "a")], [(9, "a"), (3, "b"), (4, None), (6, "c")], [], [(7, ""), (8, "a")]]
    path = shared_folder(spark)
    for batch in batches:
        # Opened anew for each batch, as later jobs do.
        exact_copies.DigestIndex(spark, path, 4).add(spark.createDataFrame(batch, "doc_id long, text string"))
    docs = spark.createDataFrame(sum(batches, []), "doc_id long, text string")
    found = exact_copies.mark_copies(docs, exact_copies.DigestIndex(spark, path, 4).read()).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        1: (9, 4, False), 2: (9, 4, False), 8: (9, 4, False), 9: (9, 4, True), 5: (5, 2, True), 3: (5, 2, False),
        4: (7, 2, False), 7: (7, 2, True), 6: (6, 1, True)}
    with pytest.raises(ValueError, match="4 buckets"):
        exact_copies.DigestIndex(spark, path, 8)


def test_own_columns_with_helper_names_survive(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1), (2, "a", "y", 2), (2, "a", "y", 2), (3, None, "z", 3)],
                                 "doc_id long, text string, _Digest string, _key_doc_id long")
    kept = exact_copies.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.orderBy(F.col("doc_id")).collect())) == [(2, "a", "y", 2), (3, None, "z", 3)]
