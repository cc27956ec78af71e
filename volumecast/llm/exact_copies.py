"""Exact duplicates by a persistent index of text digests.

The index holds one row per text in a table bucketed and sorted by digest. A batch of
documents is aggregated to one row per digest and anti-joined with the index (a sort-merge
join that does not shuffle the index); what remains is new and is appended. Copies of texts
that the index already holds are kept in a second table of the same layout, so that the
number of copies and the document that stays cover all batches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.storage import choose_rows, cut_lineage, free_name, shared_folder


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """Digests seen so far, with the document that stands for each and its number of copies.

    `path` is the index folder; an existing one is opened again and must be given the number
    of buckets that it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark, self.buckets = spark, buckets
        layout = spark.range(1, numPartitions=1).select(F.lit(buckets).alias("buckets"))
        layout.write.mode("ignore").parquet(f"{path}/layout")
        found = spark.read.schema("buckets int").parquet(f"{path}/layout").first().buckets
        if found != buckets:
            raise ValueError(f"the index in {path} has {found} buckets, not {buckets}")
        self.texts, self.copies = self._table(f"{path}/texts"), self._table(f"{path}/copies")

    def _table(self, path: str) -> str:
        name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return name

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.repartition(self.buckets, "digest").write.insertInto(table)
        self.spark.catalog.refreshTable(table)

    def read(self) -> DataFrame:
        """(digest, keep_id, group_size), one row per text, over all batches."""
        texts, copies = self.spark.table(self.texts), self.spark.table(self.copies)
        if copies.isEmpty():
            return texts
        later = copies.groupBy("digest").agg(F.max("keep_id").alias("later_id"), F.sum("group_size").alias("later_size"))
        return (texts.join(later.hint("merge"), "digest", "left")
                .select("digest", F.greatest("keep_id", "later_id").alias("keep_id"),
                        (F.col("group_size") + F.coalesce("later_size", F.lit(0))).alias("group_size")))

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents. The largest doc_id of equal texts stands for them, in
        whichever batch it came. A batch added twice is counted twice."""
        batch = (docs.select("doc_id", text_digest().alias("digest")).groupBy("digest")
                 .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
        seen = self.spark.table(self.texts).select("digest")
        if not seen.isEmpty():
            batch = cut_lineage(self.spark, batch)
            self._append(batch.hint("merge").join(seen, "digest", "left_semi"), self.copies)
        self._append(batch.hint("merge").join(seen, "digest", "left_anti"), self.texts)


def index_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A new index over `docs`, as (digest, keep_id, group_size)."""
    index = DigestIndex(spark, shared_folder(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(docs)
    return index.read()


def mark_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """`doc_id` of each row with the document that stays for its text, the number of equal
    texts, whether this row stays, and the digest. `index` must hold the texts of `docs`. A
    null text equals an empty one; rows repeated under one doc_id count as copies, and all
    of them are marked as kept if that doc_id stays. No rows give no rows."""
    return (docs.select("doc_id", text_digest().alias("digest")).join(index, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each text, the one with the largest doc_id, with all its columns. Rows
    repeated under one doc_id count as copies too; an empty text is a text like any other."""
    digest = free_name(docs, "_digest")
    kept = index_documents(spark, docs).select(F.col("keep_id").alias("doc_id"), F.col("digest").alias(digest))
    docs = choose_rows(spark, docs.withColumn(digest, text_digest()), kept)
    repeated = cut_lineage(spark, docs.groupBy(digest).count().where("count > 1").select(digest))
    if not repeated.isEmpty():
        docs = choose_rows(spark, docs, repeated, "left_anti").union(
            choose_rows(spark, docs, repeated).dropDuplicates([digest]))
    return docs.drop(digest)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mark_copies(docs, index_documents(spark, docs))
