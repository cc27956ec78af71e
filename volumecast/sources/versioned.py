"""Write-once tables: every write adds a new version folder, nothing is deleted.

A table is a folder of versions, ``<table>/version=<time>-<id>/``. A version
counts once its write has committed (Spark's ``_SUCCESS`` marker), so a write
cut short by a failure is never read. Readers take the latest committed
version, or, for a keyed table, the latest version of each key (for example
each model name, or each logged run), so rewriting one key leaves the others
as they were. A retried write simply adds a newer version.

Finding versions is a listing of the table's files (or, for tables that can
hold very many files, one small job over that listing) plus a check of the
markers. Old versions stay on storage: in a keyed table one can hold the only copy
of a key, so none may be deleted by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "version"

# Version folders already seen committed in this process; a commit is final.
_CONFIRMED: set[str] = set()


def new_version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class VersionedTable:
    """A write-once Parquet table at ``path``, optionally keyed by partition columns."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (),
                 cluster: bool = False, large: bool = False, key_type: str = "string"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        # Declared, since Spark would read a folder name like 007 as the number 7.
        self.key_type = key_type
        # Tables that can hold very many files (loaded tickets) find their
        # versions with a small job; the others list their files directly.
        self.large = large
        # Gather each key's rows into one task before writing: one file per key
        # instead of one per task and key. Only for tables whose rows per key
        # are few (a model, a logged run, a file's daily counts).
        self.cluster = cluster

    def write(self, df: DataFrame) -> str:
        """Add ``df`` as a new version; return the version folder."""
        dest = f"{self.path}/{VERSION}={new_version()}"
        if self.keys and self.cluster:
            df = df.repartition(*self.keys)
        writer = df.write.mode("errorifexists")
        if self.keys:
            writer = writer.partitionBy(*self.keys)
        writer.parquet(dest)
        return dest

    def _committed(self, version: str) -> bool:
        version_dir = f"{self.path}/{VERSION}={version}"
        if version_dir in _CONFIRMED:
            return True
        try:
            self.spark.read.text(version_dir + "/_SUCCESS")
        except AnalysisException:
            return False
        _CONFIRMED.add(version_dir)
        return True

    def _inventory(self) -> list[tuple]:
        """Distinct (version, key values...) of the stored data files, as text."""
        return self._inventory_by_job() if self.large else self._inventory_by_listing()

    def _inventory_by_listing(self) -> list[tuple]:
        try:
            files = (self.spark.read.option("basePath", self.path)
                     .text(f"{self.path}/{VERSION}=*").inputFiles())
        except AnalysisException:
            return []
        marker = f"/{VERSION}="
        out = set()
        for f in files:
            if not f.endswith(".parquet"):
                continue
            parts = f[f.rfind(marker) + 1:].split("/")[:-1]
            values = dict(part.split("=", 1) for part in parts if "=" in part)
            # File URIs encode the folder names, which Spark escapes in turn.
            out.add((values[VERSION], *[unquote(unquote(values.get(k, ""))) for k in self.keys]))
        return sorted(out)

    def _inventory_by_job(self) -> list[tuple]:
        """A small job over the file listing: partition values come from folder
        names and no data is read, so only the distinct pairs reach the driver,
        however many files the table holds."""
        try:
            inv = (self.spark.read.format("binaryFile")
                   .option("pathGlobFilter", "*.parquet")
                   .option("basePath", self.path)
                   .load(f"{self.path}/{VERSION}=*"))
            cols = [F.col(c).cast("string") for c in (VERSION, *self.keys)]
            inv = inv.select(*cols).distinct()
        except AnalysisException:  # no table yet, or one without data files
            return []
        return sorted(tuple(r) for r in inv.collect())

    def key_values(self) -> list[tuple[str, ...]]:
        """The distinct keys of committed rows in order, as text, found by folder names."""
        return sorted({tuple(key) for version, *key in self._inventory() if self._committed(version)})

    def versions(self) -> list[str]:
        """Committed version folders, oldest first."""
        names = sorted({row[0] for row in self._inventory()})
        return [f"{self.path}/{VERSION}={v}" for v in names if self._committed(v)]

    def latest(self) -> str | None:
        for v in sorted({row[0] for row in self._inventory()}, reverse=True):
            if self._committed(v):
                return f"{self.path}/{VERSION}={v}"
        return None

    def read(self, schema: StructType | str | None = None, where: dict[str, str] | None = None) -> DataFrame:
        """The current rows: the latest version, or the latest version of each key.
        ``where`` narrows a keyed table to some key values."""
        if not self.keys:
            path = self.latest()
            if path is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(path)
        newest: dict[tuple, str] = {}
        for version, *key in sorted(self._inventory()):
            if where and any(key[self.keys.index(k)] != str(v) for k, v in where.items()):
                continue
            if self._committed(version):
                newest[tuple(key)] = version
        if not newest and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not newest:
            raise FileNotFoundError(f"no committed version under {self.path} for {where or 'any key'}")
        chosen = sorted({"\u0001".join((v, *k)) for k, v in newest.items()})
        versions = sorted({f"{self.path}/{VERSION}={v}" for v in newest.values()})
        reader = self.spark.read.option("basePath", self.path)
        stored = reader.parquet(*versions).schema
        declared = ", ".join(f"`{f.name}` {self.key_type if f.name in self.keys else f.dataType.simpleString()}" for f in stored)
        df = reader.schema(declared).parquet(*versions)
        # A filter on partition columns only: Spark prunes the folders it reads.
        tag = F.concat_ws("\u0001", F.col(VERSION).cast("string"), *[F.col(k).cast("string") for k in self.keys])
        return df.where(tag.isin(chosen)).drop(VERSION)
