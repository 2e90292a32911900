"""Rows that the vault models read, against the stages that they stand for."""

from __future__ import annotations

import datetime as dt

from hashvault.operators.staging import cut_down, stage
from hashvault.plans.models import build_model
from hashvault.plans.stages import (
    CUSTOMER_COLUMNS, LINE_COLUMNS, ORDERS_STAGE, order_deliveries, raw_orders, v_stg_inventory, v_stg_orders,
)
from hashvault.plans.warehouse import Warehouse
from hashvault.sources.landing import LANDING_SCHEMAS, Landing
from hashvault.sources.tables import TableStore, new_store_root

DAYS = [dt.date(1995, 1, d) for d in (1, 2)]


def landing(spark):
    """Order 1 arrives with two lines, order 2 with none on its day, order 3 without a customer; order 1 comes again."""
    rows = {
        "src_orders": [dict(o_orderkey=k, o_custkey=c, o_orderstatus="O", load_date=d) for k, c, d in (
            (1, 7, DAYS[0]), (2, 7, DAYS[0]), (3, None, DAYS[0]), (1, 7, DAYS[1]))],
        "src_lineitem": [dict(l_orderkey=k, l_linenumber=n, l_partkey=n, l_suppkey=5, load_date=d) for k, n, d in (
            (1, 1, DAYS[0]), (1, 2, DAYS[0]), (2, 1, DAYS[1]), (3, 1, DAYS[0]), (1, 1, DAYS[1]))],
        "src_customer": [dict(c_custkey=7, c_name="x", load_date=DAYS[0])],
    }
    frames = {t: spark.createDataFrame([tuple(r.get(c) for c in s.names) for r in rows.get(t, [])], s)
              for t, s in LANDING_SCHEMAS.items()}
    return Landing(spark, "", frames=frames)


def test_deliveries_are_the_order_stage_without_lines(spark):
    lnd = landing(spark)
    got = order_deliveries(lnd)
    want = raw_orders(lnd).drop(*LINE_COLUMNS).distinct()
    assert got.count() == 4 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_part_of_a_stage_equals_the_whole(spark):
    rows, wanted = raw_orders(landing(spark)), ["customer_pk", "order_hashdiff", "effective_from", "load_date"]
    spec, columns = cut_down(ORDERS_STAGE, wanted)
    part, whole = (df.select(*wanted) for df in (stage(rows.select(*columns), spec), stage(rows, ORDERS_STAGE)))
    assert part.exceptAll(whole).count() == whole.exceptAll(part).count() == 0


def test_a_run_leaves_no_stage_rows_behind(spark):
    store = TableStore(spark, new_store_root(spark, "stage-rows"))
    Warehouse(spark, landing(spark), store).full_refresh(models=["hub_order", "link_customer_order"])
    assert store.read("hub_order").count() == 2 and store.read("link_customer_order").count() == 1
    assert not [c for c in store.fs.children(store.root) if c.startswith("_stages")]


def plan(df):
    return df._jdf.queryExecution().toString()


def test_customers_are_joined_only_for_models_that_use_them(spark):
    lnd = landing(spark)
    for rows in (raw_orders, order_deliveries):
        got, want = rows(lnd, customers=False), rows(lnd).drop(*CUSTOMER_COLUMNS)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    for model, used in (("link_inventory", False), ("hub_lineitem", False), ("sat_order_customer_details", True)):
        st = Warehouse(spark, lnd, TableStore(spark, new_store_root(spark, "stage-rows"))).stages([model])
        assert all(("c_custkey" in plan(df)) == used for df in st.of(model).values())


def test_rows_of_keys_with_few_rows_are_shuffled_once_for_their_satellite(spark):
    lnd = landing(spark)
    for model, name, staged in (("sat_inv_inventory_details", "inventory", v_stg_inventory(lnd)),
                                ("sat_order_order_details", "orders", v_stg_orders(lnd))):
        made = build_model(model, {name: spark.createDataFrame(staged.collect(), staged.schema)})
        assert made._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
