"""Write-once tables: versions are added, the latest committed one is read."""

import os

import pytest

from volumecast.sources.versioned import VersionedTable


@pytest.mark.parametrize("large", [False, True])
def test_latest_version_and_keys(spark, scratch, large):
    t = VersionedTable(spark, scratch + "/t", ["k"], cluster=True, large=large)
    # A key value with characters that folder names escape.
    t.write(spark.createDataFrame([(5, "a b/c=d")], "x int, k string"))
    t.write(spark.createDataFrame([(1, "a"), (2, "b")], "x int, k string"))
    t.write(spark.createDataFrame([(3, "a")], "x int, k string"))
    assert sorted(map(tuple, t.read().select("x", "k").collect())) == [(2, "b"), (3, "a"), (5, "a b/c=d")]
    assert [r.x for r in t.read(where={"k": "b"}).collect()] == [2]
    assert [r.x for r in t.read(where={"k": "a b/c=d"}).collect()] == [5]
    assert len(t.versions()) == 3


@pytest.mark.parametrize("large", [False, True])
def test_unfinished_write_is_never_read(spark, scratch, large):
    t = VersionedTable(spark, scratch + "/u", large=large)
    t.write(spark.createDataFrame([(1,)], "x int"))
    # A later version folder whose write never committed (no _SUCCESS marker).
    broken = os.path.join(scratch, "u", "version=99991231T000000000000-00000000")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    assert [r.x for r in t.read().collect()] == [1]
    assert len(t.versions()) == 1
    assert t.latest().endswith(t.versions()[0].rsplit("/", 1)[-1])


def test_nothing_written_yet(spark, scratch):
    t = VersionedTable(spark, scratch + "/none")
    assert t.versions() == [] and t.latest() is None
