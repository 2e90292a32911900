"""Landing reads and landing jobs, with landing files written here (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hashvault.plans import queries as q
from hashvault.sources.landing import LANDING_SCHEMAS, LANDING_TABLES, SchemaMismatch, land_source_files, read_landing
from hashvault.sources.tables import TableStore, shared_root


def _folder(spark, bad_region=False):
    root = os.path.join(shared_root(spark), f"landing-{uuid.uuid4().hex[:8]}")
    src = data_dir("sf0.001")
    for t in LANDING_TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == "src_orders":
            # Made-up bad rows: one order with no key and one with no load date.
            extra = spark.createDataFrame(
                [(None, 1, "O", None, None, None, None, 0, None, dt.date(1995, 1, 1)),
                 (99, 1, "O", None, None, None, None, 0, None, None)], LANDING_SCHEMAS[t])
            df = df.unionByName(extra)
        if t == "src_region" and bad_region:
            df = df.withColumn("r_regionkey", F.col("r_regionkey").cast("string"))
        df.write.parquet(f"{root}/{t}.parquet")
    return root


def test_land_source_files_counts_and_quarantines(spark):
    folder = _folder(spark)
    store = TableStore(spark, os.path.join(shared_root(spark), f"store-{uuid.uuid4().hex[:8]}"))
    counts = land_source_files(spark, folder, store)
    totals = counts.groupBy("table_name").agg(F.sum("rows_read").alias("r"), F.sum("rows_accepted").alias("a"),
                                              F.sum("rows_rejected").alias("x"))
    got = {r.table_name: (r.r, r.a, r.x) for r in totals.collect()}
    n_orders = spark.read.parquet(f"{folder}/src_orders.parquet").count()
    assert got["src_orders"] == (n_orders, n_orders - 2, 2)
    assert store.read("quarantine").count() == 2
    assert store.read("landed_src_orders").count() == n_orders - 2
    again = land_source_files(spark, folder, store)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in counts.collect()}
    assert store.read("landed_src_orders").count() == n_orders - 2


def test_schema_mismatch_is_refused(spark):
    folder = _folder(spark, bad_region=True)
    with pytest.raises(SchemaMismatch):
        read_landing(spark, f"{folder}/src_region.parquet", "src_region")


def test_amended_version_lands_once(spark):
    out = q.land_amended_version(spark, data_dir("odd"))
    assert out.groupBy("c_custkey").count().filter("count > 1").count() == 0
    assert out.filter(F.col("c_comment") != "Modified on 1999-01-02").count() == 0


def test_changed_customers_are_numbered_in_key_order(spark):
    rows = sorted(q.changed_customers_in_load(spark, data_dir("odd")).collect(), key=lambda r: r.row_pos)
    assert [r.row_pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.c_custkey for r in rows] == sorted(r.c_custkey for r in rows)
