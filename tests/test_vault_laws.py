"""Incremental loads equal full builds and reruns add nothing, on the smallest landing folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hashvault.plans import queries as q
from hashvault.plans.warehouse import Warehouse, changed_rows
from hashvault.sources.landing import Landing
from hashvault.sources.tables import TableStore, shared_root

CUT = q.CUT_OFF


def _bag(df, drop=("updated_at",)):
    cols = [c for c in df.columns if c not in drop]
    return df.select(*cols)


def _same(a, b):
    return changed_rows(_bag(a), _bag(b), ignore=()) == (0, 0)


@pytest.fixture(scope="module")
def built(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    full = Warehouse(spark, landing, TableStore(spark, os.path.join(shared_root(spark), f"full-{uuid.uuid4().hex[:8]}")))
    full.full_refresh()
    inc = Warehouse(spark, landing.up_to(CUT),
                    TableStore(spark, os.path.join(shared_root(spark), f"inc-{uuid.uuid4().hex[:8]}")))
    inc.full_refresh()
    inc2 = Warehouse(spark, landing, inc.store)
    inc2.incremental_run()
    return full, inc2


# Inventory satellites are left out: the inventory stage pairs every stock version, whenever it
# landed, with the ordering lines, so stock landed later also changes rows of earlier load dates.
# The transactional link is left out too: stored events are never revised (tested below).
@pytest.mark.parametrize("name", [
    "hub_customer", "hub_order", "hub_part", "hub_nation", "link_customer_order", "link_inventory_allocation",
    "link_nation_region", "sat_order_customer_details", "sat_order_order_details", "sat_order_lineitem_details",
    "pit_customer", "dim_customer",
])
def test_incremental_equals_full(built, name):
    full, inc = built
    assert _same(full.read(name), inc.read(name)), name


def test_transactional_link_only_adds_missing_keys(built):
    full, inc = built
    t_full, t_inc = full.read("t_link_transactions"), inc.read("t_link_transactions")
    assert t_inc.groupBy("transaction_pk").count().filter("count > 1").count() == 0
    assert t_full.select("transaction_pk").exceptAll(t_inc.select("transaction_pk")).count() == 0
    assert t_inc.count() == t_full.count()


def test_incremental_dimension_has_one_current_row(built):
    _, inc = built
    counts = inc.read("dim_customer").groupBy("customer_pk").agg(F.count_if("is_current").alias("n"))
    assert counts.filter("n <> 1").count() == 0


def test_incremental_fact_keeps_old_keys_and_refreshes_new_orders(built):
    full, inc = built
    f_full, f_inc = full.read("fct_orders"), inc.read("fct_orders")
    assert f_inc.count() == f_full.count()
    cols = [c for c in f_full.columns if c not in ("customer_sk", "updated_at")]
    assert _same(f_full.select(*cols), f_inc.select(*cols))
    late = f_inc.filter(F.col("load_date") > F.lit(CUT))
    assert _same(late, f_full.join(late.select("order_sk"), "order_sk", "left_semi"))


def test_rerun_adds_nothing(spark, built):
    _, inc = built
    before = {n: inc.read(n) for n in ("hub_customer", "sat_order_customer_details", "pit_customer",
                                       "dim_customer", "fct_orders", "t_link_transactions")}
    Warehouse(spark, inc.landing, inc.store).incremental_run()
    for n, df in before.items():
        assert _same(df, inc.read(n)), n


def test_resume_after_stop_matches_clean_build(spark, built):
    full, _ = built
    store = TableStore(spark, os.path.join(shared_root(spark), f"resume-{uuid.uuid4().hex[:8]}"))
    Warehouse(spark, full.landing, store).full_refresh(stop_after_raw_vault=True)
    assert not store.exists("pit_customer")
    Warehouse(spark, full.landing, store).full_refresh(resume=True)
    for n in ("hub_customer", "pit_customer", "dim_customer", "fct_orders"):
        assert _same(full.read(n), store.read(n)), n


def test_load_in_sequence_ends_like_a_full_build(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    days = [dt.date(1992, 6, 30), dt.date(1994, 12, 31), dt.date(1996, 12, 31), dt.date(1999, 1, 1)]
    models = ("sat_order_customer_details", "as_of_date", "dim_customer")
    store = TableStore(spark, os.path.join(shared_root(spark), f"seq-{uuid.uuid4().hex[:8]}"))
    wh = Warehouse(spark, landing, store)
    wh.load_in_sequence(days, models=models)
    clean = Warehouse(spark, landing, TableStore(spark, os.path.join(shared_root(spark), f"seqf-{uuid.uuid4().hex[:8]}")))
    clean.full_refresh(models=models)
    assert _same(clean.read("dim_customer"), store.read("dim_customer"))
    assert store.read_marker("sequence-last-day") == days[-1].isoformat()
