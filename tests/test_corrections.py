"""Corrected warehouses equal clean builds, in every stored table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hashvault.plans import corrections
from hashvault.plans import queries as q
from hashvault.plans.warehouse import ALL_MODELS, Warehouse
from hashvault.sources.landing import LANDING_TABLES, Landing
from hashvault.sources.tables import TableStore, new_store_root

IGNORE = ("updated_at", "type")


def tables(wh):
    return {n: wh.read(n) for n in ALL_MODELS}


def clean_build(spark, landing):
    wh = Warehouse(spark, landing, TableStore(spark, new_store_root(spark, "clean")))
    wh.full_refresh()
    return tables(wh)


def assert_same(got, want):
    rows = corrections.differences(got, want, ALL_MODELS, IGNORE).collect()
    assert not [r for r in rows if r.rows_added or r.rows_removed] and len(rows) == len(ALL_MODELS)


@pytest.fixture(scope="module")
def warehouse(spark):
    """A warehouse over landing tables to which a corrected nation and a new region text of June 1995 are added."""
    landing = Landing(spark, data_dir("sf0.001"))
    day = F.lit(dt.date(1995, 6, 9))
    extra = {"src_nation": landing["src_nation"].filter("n_nationkey = 3").limit(1).withColumn("n_comment", F.lit("new")),
             "src_region": landing["src_region"].filter("r_regionkey = 2").withColumn("r_comment", F.lit("new"))}
    frames = {n: landing[n].unionByName(extra[n].withColumn("load_date", day)) if n in extra else landing[n]
              for n in LANDING_TABLES}
    store = TableStore(spark, new_store_root(spark, "corrected"))
    wh = Warehouse(spark, corrections.stored_landing(store, Landing(spark, landing.folder, frames=frames)), store)
    wh.full_refresh()
    return wh


def test_withdrawn_and_late_loads(spark, warehouse):
    first = tables(warehouse)
    removed = corrections.withdraw(warehouse, F.col("load_date").between(*map(F.lit, q.FAULTY_LOADS)))
    assert all(removed[n].count() for n in ("src_orders", "src_lineitem", "src_nation", "src_region"))
    without = tables(warehouse)
    assert_same(without, clean_build(spark, warehouse.landing))
    corrections.deliver_late(warehouse, removed)
    assert_same(tables(warehouse), first)
    versions = {n: warehouse.store.version(n) for n in ALL_MODELS}
    Warehouse(spark, warehouse.landing, warehouse.store).incremental_run()
    assert versions == {n: warehouse.store.version(n) for n in ALL_MODELS}


def test_erased_customers(spark, warehouse):
    corrections.erase_customers(warehouse, warehouse.landing["src_customer"].filter("c_custkey % 3 = 1"))
    got = tables(warehouse)
    assert_same(got, clean_build(spark, warehouse.landing))
    assert got["dim_customer"].filter("customer_name = 'ERASED' and customer_phone is null").count()


def test_a_stopped_incremental_run_is_completed(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    stores = [TableStore(spark, new_store_root(spark, "stopped")) for _ in range(2)]
    for store in stores:
        Warehouse(spark, landing.up_to(q.CUT_OFF), store).full_refresh()
    stopped, straight = (Warehouse(spark, landing, s) for s in stores)
    stopped.incremental_run(stop_after_raw_vault=True)
    stopped.incremental_run()
    straight.incremental_run()
    assert_same(tables(stopped), tables(straight))


def test_new_days_are_appended_to_the_pit(spark):
    out = q.pit_customer_new_days(spark, data_dir("sf0.001"))
    whole = q.pit_customer(spark, data_dir("sf0.001"))
    stored = whole.join(out, ["customer_pk", "as_of_date"], "left_anti")
    assert out.exceptAll(whole).isEmpty() and not out.isEmpty()
    assert stored.agg(F.max("as_of_date")).first()[0] == q.CUT_OFF
    assert stored.count() + out.count() == whole.count()
