"""Benchmark passages in training documents, also with some words replaced.

Spaced seeds hash a few words at fixed offsets and ignore those between, so that a replaced
word spoils only the seeds that look at it. Documents and benchmark items meet on equal
hashes. Each hit aligns a document with an item; all words of the item are then compared with
those of the document at that alignment. Items too short for a seed are found as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.storage import choose_rows, cut_lineage

#: Word offsets that each seed looks at. In a passage of 11 to 18 words, one seed at least
#: stays whole however words are replaced, as long as enough of them agree.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 2, 3, 8), (0, 4, 7, 9, 10), (0, 1, 2, 3, 4))
SPAN = 1 + max(map(max, MASKS))
#: A passage has this many agreeing words, or this share of a shorter item, and its words
#: agree in this share from the first to the last. Words around it do not count against it.
MIN_WORDS, MIN_SHARE = 13, 0.75
#: Benchmarks of up to this many seeds are sent to all executors, larger ones are joined by
#: a shuffle.
MAX_BROADCAST_SEEDS = 500_000


def text_words(text: str) -> Column:
    """The words of a text in lower case; one empty word for a null or blank text."""
    spaces = " \t\n\v\f\r"
    return F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(spaces)), f"[{spaces}]+")


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """(key, size, place, seed): the hash of the words that a mask looks at, for each place in
    the array `words` where the mask fits."""
    offsets = F.array(*(F.array(*map(F.lit, mask)) for mask in MASKS))
    looked_at = [F.get("words", F.col("place") + F.get("offsets", F.lit(i))) for i in range(len(MASKS[0]))]
    return (texts.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
            .select(key, "words", "place", F.posexplode(offsets).alias("mask", "offsets"))
            .where(F.col("place") + F.get("offsets", F.lit(len(MASKS[0]) - 1)) < F.size("words"))
            .select(key, F.size("words").alias("size"), "place", F.xxhash64("mask", *looked_at).alias("seed")))


def windows(texts: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """(key, place, seed): the hash of all words of each stretch of these sizes."""
    return (texts.select(key, "words", F.explode(F.array(*map(F.lit, sizes))).alias("size")).where(F.size("words") >= F.col("size"))
            .select(key, "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("place"))
            .select(key, "place", F.xxhash64("size", F.slice("words", F.col("place") + 1, F.col("size"))).alias("seed")))


def alignments(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, size, shift, same) for each way to lay an item of `size` words over a
    document, `shift` words from its start, so that a seed agrees, or all words of an item
    too short for one: the places in the item of all words that agree."""
    spark = docs.sparkSession
    items = (benchmark.select("item_id", text_words("text").alias("words")).where("words != array('')")
             .withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]))
    short = items.where(F.size("words") < SPAN).select("item", F.size("words").alias("size"), F.lit(0).alias("place"), "words")
    item_seeds = (seeds(items.where(F.size("words") >= SPAN), "item")
                  .union(short.withColumn("words", F.xxhash64("size", "words"))).withColumnRenamed("place", "item_place"))
    size = "broadcast" if item_seeds.count() <= MAX_BROADCAST_SEEDS else "merge"
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), text_words("text").alias("words"))
    doc_seeds = seeds(texts, "doc").drop("size")
    sizes = [row.size for row in short.select("size").distinct().collect()]
    if sizes:
        doc_seeds = doc_seeds.union(windows(texts, "doc", sizes))
    hits = cut_lineage(spark, doc_seeds.join(item_seeds.hint(size), "seed")
                       .select("doc", "item", "size", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    passages = (choose_rows(spark, texts, hits.select("doc")).join(hits, "doc")
                .select("doc_id", "item", "size", "shift",
                        F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("size")).alias("passage")))
    # A passage that begins before the document lacks its first words.
    place_in_passage = F.least("shift", F.lit(0))
    same = F.filter(F.sequence(F.lit(0), F.col("size") - 1),
                    lambda i: F.get("passage", i + place_in_passage) == F.get("words", i))
    return passages.join(items.hint(size), "item").select("doc_id", "item_id", "size", "shift", same.alias("same"))


def longest_passage(same: str) -> Column:
    """(n_words, before) of the stretch with the most agreeing words, of those that are dense
    enough: their number, and the place of the first, negated.

    The stretch from the i-th to the j-th agreeing word is dense enough if
    i - MIN_SHARE * place(i) <= j + 1 - MIN_SHARE * (place(j) + 1). So one pass over both
    sides in sorted order meets, before each last word, all first words that go with it; the
    earliest of them gives the longest stretch."""
    def sides(place: Column, number: Column) -> Column:
        return F.array(*(F.struct((number + last - MIN_SHARE * (place + last)).alias("key"), F.lit(last).alias("last"),
                                  number.alias("number"), place.alias("place")) for last in (0, 1)))

    def meet(state: Column, side: Column) -> Column:
        first = F.when(side["last"] == 0, F.least(state["first"], F.struct(side["number"].alias("number"), side["place"].alias("place"))))
        stretch = F.struct((side["number"] - state["first"]["number"] + 1).alias("n_words"), (-state["first"]["place"]).alias("before"))
        return F.struct(F.coalesce(first, state["first"]).alias("first"),
                        F.when(side["last"] == 1, F.greatest(state["best"], stretch)).otherwise(state["best"]).alias("best"))

    none = F.lit(None).cast("struct<first: struct<number: int, place: int>, best: struct<n_words: int, before: int>>")
    return F.aggregate(F.array_sort(F.flatten(F.transform(same, sides))), none, meet, lambda state: state["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words, start) for each document and benchmark item that share a
    passage: the number of agreeing words and the place of the first in the document.

    Of items with fewer words than a seed spans, all words must agree. Blank ones match nothing."""
    least = F.when(F.col("size") < SPAN, F.col("size")).otherwise(F.least(F.lit(MIN_WORDS), F.ceil(F.col("size") * MIN_SHARE)))
    return (alignments(docs, benchmark).where(F.size("same") >= least)
            .select("doc_id", "item_id", "shift", least.alias("least"), longest_passage("same").alias("passage"))
            .where("passage.n_words >= least")
            .groupBy("doc_id", "item_id")
            .agg(F.max("passage.n_words").alias("n_words"), F.min(F.col("shift") - F.col("passage.before")).alias("start")))


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all columns."""
    return choose_rows(spark, docs, find_leaks(docs, benchmark).select("doc_id"), "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
