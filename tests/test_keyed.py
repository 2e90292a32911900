"""Merges that rewrite only the partitions of their keys."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hashvault.sources.keyed import PART, KeyedTable
from hashvault.sources.tables import new_store_root


@pytest.fixture()
def table(spark):
    table = KeyedTable(spark, new_store_root(spark, "keyed"), "k", parts=8)
    table.create(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit(1).alias("n")))
    return table


def files(table):
    return {p: p.stat().st_mtime_ns for p in Path(table.path.removeprefix("file:")).rglob("*.parquet")}


def test_merge_computes_its_source_once_and_leaves_other_partitions(spark, table):
    before, seen = files(table), spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    source = spark.createDataFrame([(7, "new", None), (200, "new", 2)], "k long, v string, n int")
    got = {r.k: (r.v, r.n) for r in table.merge(source.mapInArrow(counted, source.schema)).collect()}
    assert seen.value == 2
    assert got == {k: ("old", 1) for k in range(100)} | {7: ("new", None), 200: ("new", 2)}
    parts = {f"{PART}={r[0]}" for r in source.select(F.pmod(F.xxhash64("k"), F.lit(8))).collect()}
    after = files(table)
    assert {p for p in before if p.parent.name not in parts} == {p for p in after if p.parent.name not in parts}
    assert all(after[p] == before[p] for p in before if p in after) and len(parts) < 8


def test_merge_of_chosen_columns_and_refused_sources(spark, table):
    rows = {r.k: (r.v, r.n) for r in table.merge(spark.createDataFrame([(3, "x", 9)], "k long, v string, n int"), ["n"]).collect()}
    assert rows[3] == ("old", 9) and len(rows) == 100
    for bad in ([(1, "a", 1), (1, "b", 1)], [(None, "a", 1)]):
        with pytest.raises(ValueError):
            table.merge(spark.createDataFrame(bad, "k long, v string, n int"))
    assert table.read().count() == 100
