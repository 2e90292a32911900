"""Stored tables: generations, appends, merges and deletes, on rows built here."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from hashvault.sources.tables import TableStore, merge_frames, shared_root


@pytest.fixture()
def store(spark):
    return TableStore(spark, os.path.join(shared_root(spark), f"tables-{uuid.uuid4().hex[:8]}"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_append_then_overwrite_round_trip(spark, store):
    store.append("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    store.append("t", spark.createDataFrame([(2, "b"), (2, "b")], "k int, v string"))
    assert rows(store.read("t"), "k", "v") == [(1, "a"), (2, "b"), (2, "b")]
    assert rows(store.read_last_batch("t"), "k") == [(2,), (2,)]
    before = store.read("t")
    store.overwrite("t", before.filter("k = 1"))
    assert rows(store.read("t"), "k") == [(1,)]
    assert rows(before, "k") == [(1,), (2,), (2,)]


def test_uncommitted_generation_is_invisible(spark, store):
    store.append("t", spark.createDataFrame([(1,)], "k int"))
    spark.createDataFrame([(9,)], "k int").write.parquet(f"{store.root}/t/g000002/b000001")
    assert rows(store.read("t"), "k") == [(1,)]
    store.overwrite("t", spark.createDataFrame([(3,)], "k int"))
    assert rows(store.read("t"), "k") == [(3,)]


def test_merge_replaces_whole_rows_and_inserts(spark, store):
    store.append("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    store.merge("t", spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), "k")
    assert rows(store.read("t"), "k", "v") == [(1, "a"), (2, "B"), (3, "c")]


def test_merge_refuses_repeated_or_null_keys(spark, store):
    store.append("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(ValueError):
        store.merge("t", spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string"), "k")
    with pytest.raises(ValueError):
        store.merge("t", spark.createDataFrame([(None, "x")], "k int, v string"), "k")
    assert rows(store.read("t"), "k", "v") == [(1, "a")]


def test_merge_of_chosen_columns_keeps_the_rest_and_takes_nulls(spark):
    target = spark.createDataFrame([(1, "n1", 10, "x"), (2, "n2", 20, "y")], "k int, name string, bal int, seen string")
    source = spark.createDataFrame([(2, "N2", None, "z"), (3, "n3", 30, "w")], "k int, name string, bal int, seen string")
    out = merge_frames(target, source, "k", update_columns=["bal", "seen"])
    assert rows(out, "k", "name", "bal", "seen") == [(1, "n1", 10, "x"), (2, "n2", None, "z"), (3, "n3", 30, "w")]


def test_delete_where_keeps_unknown_and_is_idempotent(spark, store):
    store.append("t", spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02"), (3, None)], "k int, d string"))
    cond = F.col("d") == F.lit("2020-01-01")
    store.delete_where("t", cond)
    store.delete_where("t", cond)
    assert rows(store.read("t"), "k") == [(2,), (3,)]
