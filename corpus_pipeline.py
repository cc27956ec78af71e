"""Clean a text corpus and turn it into tokens, one stored stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from volumecast.llm.decontamination import drop_leaks
from volumecast.llm.exact_copies import drop_copies
from volumecast.llm.ngram_join import drop_similar
from volumecast.llm.piece_tokens import default_model, load_pieces, tokenize
from volumecast.llm.storage import cut_lineage
from volumecast.llm.toxicity import drop_toxic, train


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as judged by a model of the labels table."""
    return drop_toxic(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_similar(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    return drop_leaks(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left, and check that decoding gives it back."""
    return tokenize(docs, load_pieces(default_model()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(spark, stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
