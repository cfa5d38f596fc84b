"""Storage patterns: versioned snapshots and keyed upserts."""

import os

import pytest

from gridflux.sources import store


def test_readers_see_the_newest_committed_version(spark, tmp_path):
    table = str(tmp_path / "registry")
    store.publish_version(spark.createDataFrame([(1, "old")], "id int, name string"), table)
    store.publish_version(spark.createDataFrame([(1, "new")], "id int, name string"), table)
    # A later version still being written has no _SUCCESS marker yet.
    os.makedirs(os.path.join(table, "v9999999999999-unfinished"))
    assert [tuple(r) for r in store.read_current(spark, table).collect()] == [(1, "new")]


def test_missing_table_reads_as_nothing(spark, tmp_path):
    assert store.read_current(spark, str(tmp_path / "absent")) is None


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    got = sorted(store.upsert(target, updates, ["k"]).collect(), key=str)
    # NULL keys never conflict, as in SQL.
    assert [tuple(r) for r in got] == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], key=str)


def test_upsert_twice_is_the_same(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    once = store.upsert(target, updates, ["k"])
    twice = store.upsert(once, updates, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_rejects_repeated_update_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    updates = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(store.DuplicateKeyError):
        store.upsert(target, updates, ["k"])
