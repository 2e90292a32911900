"""Bring a stored warehouse in line with landing rows that were withdrawn, delivered late or rewritten.

Appends and high-water marks can't undo a row that was already taken in: a withdrawn delivery may have been the first
sighting of a key, or have hidden an earlier version.  :func:`correct` therefore finds the keys of the changed rows,
builds those anew from what has landed now, and replaces them in every stored table.  All other keys keep their rows
and are not computed again.

A correction that stopped on the way is finished by running it again with the same arguments: each table is replaced
in one step, and building a key twice gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashvault.operators.common import union_all
from hashvault.operators.staging import stage
from hashvault.operators.temporal import without_keys
from hashvault.plans.models import HUBS, LINKS, RAW_VAULT_MODELS, SATELLITES, T_LINKS, build_model
from hashvault.plans.stages import (
    INVENTORY_STAGE, ORDERS_STAGE, TRANSACTIONS_STAGE, raw_inventory, raw_orders, raw_transactions,
    v_stg_inventory, v_stg_orders, v_stg_transactions,
)
from hashvault.plans.warehouse import CUSTOMER_SAT, Warehouse, row_changes
from hashvault.sources.landing import LANDING_TABLES, Landing
from hashvault.sources.tables import TableStore

STAGE_SPECS = {"orders": ORDERS_STAGE, "inventory": INVENTORY_STAGE, "transactions": TRANSACTIONS_STAGE}
# Landing columns that hold a staged key column, by which the landing tables are cut down before anything is joined.
LANDED_AS = {
    "orderkey": {"src_orders": "o_orderkey", "src_lineitem": "l_orderkey"},
    "customer_key": {"src_orders": "o_custkey"},
    "customer_id": {"src_orders": "o_custkey"},
    "partkey": {"src_lineitem": "l_partkey", "src_partsupp": "ps_partkey"},
    "supplierkey": {"src_lineitem": "l_suppkey", "src_partsupp": "ps_suppkey"},
}


def _with(landing: Landing, frames: Mapping[str, DataFrame]) -> Landing:
    return Landing(landing.spark, landing.folder, landing.check, {n: landing[n] for n in LANDING_TABLES} | dict(frames))


def _values(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.select(F.col(column).alias(name))


def _changed_nations(landing: Landing, changed: Mapping[str, DataFrame]) -> DataFrame:
    """Nations with a changed row of their own or of their region."""
    regions = _values(changed["src_region"], "r_regionkey", "n_regionkey")
    below = landing["src_nation"].join(regions, "n_regionkey", "left_semi")
    return _values(changed["src_nation"].unionByName(below), "n_nationkey", "nation").distinct()


def _deliveries(landing: Landing, changed: Mapping[str, DataFrame]) -> DataFrame:
    """(order key, load date) of every order delivery whose staged rows a changed row takes part in."""
    nations = _changed_nations(landing, changed)
    customers = changed["src_customer"].unionByName(
        landing["src_customer"].join(nations, F.col("c_nationkey") == F.col("nation"), "left_semi"))
    orders = landing["src_orders"].join(
        customers.select(F.col("c_custkey").alias("o_custkey"), "load_date"), ["o_custkey", "load_date"], "left_semi")
    found = ((changed["src_orders"], "o_orderkey"), (changed["src_lineitem"], "l_orderkey"), (orders, "o_orderkey"))
    return union_all([df.select(F.col(key).alias("key"), "load_date") for df, key in found]).distinct()


def _stock_pairs(landing: Landing, changed: Mapping[str, DataFrame], ordered: DataFrame) -> DataFrame:
    """(part, supplier) pairs with a changed stock, supplier or part row, or a changed order line."""
    nations = _changed_nations(landing, changed)
    suppliers = changed["src_supplier"].unionByName(
        landing["src_supplier"].join(nations, F.col("s_nationkey") == F.col("nation"), "left_semi"))
    stock = landing["src_partsupp"]
    found = [changed["src_partsupp"],
             stock.join(_values(suppliers, "s_suppkey", "ps_suppkey"), "ps_suppkey", "left_semi"),
             stock.join(_values(changed["src_part"], "p_partkey", "ps_partkey"), "ps_partkey", "left_semi")]
    pairs = [df.select(F.col("ps_partkey").alias("partkey"), F.col("ps_suppkey").alias("supplierkey")) for df in found]
    return union_all([*pairs, ordered.select("partkey", "supplierkey")]).distinct()


def _keys(raw: DataFrame, name: str) -> DataFrame:
    """Hash keys of the rows of a stage and the columns that they are made of."""
    spec = STAGE_SPECS[name]
    staged = stage(raw, replace(spec, hashdiffs={}))
    return staged.select(*spec.hash_keys, *sorted({c for parts in spec.hash_keys.values() for c in parts})).distinct()


def _touched_keys(store: TableStore, before: Landing, after: Landing,
                  changed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per stage, the keys of all staged rows that the change adds, removes or alters; stored for later steps."""
    deliveries = _deliveries(before, changed).union(_deliveries(after, changed)).distinct()
    deliveries = store.overwrite("_changed_deliveries", deliveries)

    def only_these(landing: Landing) -> Landing:
        frames = {t: landing[t].join(deliveries.withColumnRenamed("key", key), [key, "load_date"], "left_semi")
                  for t, key in (("src_orders", "o_orderkey"), ("src_lineitem", "l_orderkey"))}
        return _with(landing, frames)

    both = [only_these(before), only_these(after)]
    orders = union_all([_keys(raw_orders(x), "orders") for x in both]).distinct()
    out = {"orders": store.overwrite("_touched_orders", orders)}
    no_day = F.lit(None).cast("date")  # only keys are wanted, so each pair counts as ordered once
    pairs = [_stock_pairs(x, changed, out["orders"]).withColumn("load_date", no_day) for x in (before, after)]
    stock = [_keys(raw_inventory(x, p), "inventory") for x, p in zip((before, after), pairs)]
    out["inventory"] = store.overwrite("_touched_inventory", union_all(stock).distinct())
    payments = [_keys(raw_transactions(x), "transactions") for x in both]
    out["transactions"] = store.overwrite("_touched_transactions", union_all(payments).distinct())
    return out


def _ordered_pairs(landing: Landing) -> DataFrame:
    """(part, supplier, load date) of the order lines that arrived with their order."""
    orders = landing["src_orders"].select(F.col("o_orderkey").alias("l_orderkey"), "load_date")
    lines = landing["src_lineitem"].join(orders, ["l_orderkey", "load_date"], "left_semi")
    return lines.select(F.col("l_partkey").alias("partkey"), F.col("l_suppkey").alias("supplierkey"), "load_date")


def _rebuilt(name: str, landing: Landing, touched: Mapping[str, DataFrame]) -> tuple[DataFrame, str, DataFrame]:
    """The touched keys of a raw-vault table, the key's name, and their rows over all landing rows."""
    spec = {**HUBS, **LINKS, **SATELLITES, **T_LINKS}[name]
    stages = [spec.stage] if name in SATELLITES or name in T_LINKS else spec.stages
    keys = union_all([touched[s].select(spec.pk) for s in stages]).distinct()
    frames = {}
    for column in sorted({c for s in stages for c in STAGE_SPECS[s].hash_keys[spec.pk]} & set(LANDED_AS)):
        values = union_all([touched[s].select(column) for s in stages]).distinct()
        for t, landed in LANDED_AS[column].items():
            frames[t] = frames.get(t, landing[t]).join(_values(values, column, landed), landed, "left_semi")
    reduced = _with(landing, frames)
    build = {"orders": lambda: v_stg_orders(reduced), "transactions": lambda: v_stg_transactions(reduced),
             "inventory": lambda: v_stg_inventory(reduced, _ordered_pairs(reduced), distinct_orders=True)}
    rows = build_model(name, {s: build[s]() for s in stages})
    return keys, spec.pk, rows.join(keys, spec.pk, "left_semi")


def correct(warehouse: Warehouse, before: Landing, changed: Mapping[str, DataFrame]) -> None:
    """Make every stored table what a full build over ``warehouse.landing`` would give.

    ``before`` holds the landing tables that the stored tables were last built from.  ``changed`` holds, per landing
    table, all rows that ``before`` and ``warehouse.landing`` don't have in common; tables left out are unchanged.
    """
    after, store = warehouse.landing, warehouse.store
    changed = {n: changed.get(n, before[n].limit(0)) for n in LANDING_TABLES}
    touched = _touched_keys(store, before, after, changed)

    def replace_keys(name: str, keys: DataFrame, key: str, rows: DataFrame) -> None:
        stored = store.read(name)
        kept = without_keys(stored, keys, key) if name == "pit_customer" else stored.join(keys, key, "left_anti")
        store.overwrite(name, kept.select(*stored.columns).unionByName(rows.select(*stored.columns)))

    def vault(name: str) -> None:
        keys, key, rows = _rebuilt(name, after, touched)
        if not keys.isEmpty():
            replace_keys(name, keys, key, rows)

    warehouse._parallel(RAW_VAULT_MODELS, vault)
    customers = touched["orders"].select("customer_pk").distinct()
    hub, sat = (store.read(n).join(customers, "customer_pk", "left_semi") for n in ("hub_customer", CUSTOMER_SAT))
    pit_rows = warehouse.pit_rows(hub, sat)
    replace_keys("pit_customer", customers, "customer_pk", pit_rows)
    replace_keys("dim_customer", customers, "customer_pk", warehouse.dim_full(sat, pit_rows))
    # A fact holds its customer's current dimension key, which may be another one now.
    links = store.read("link_customer_order")
    orders = touched["orders"].select("order_pk").union(
        links.join(customers, "customer_pk", "left_semi").select("order_pk")).distinct()
    facts = warehouse.fact_rows(store.read("sat_order_order_details").join(orders, "order_pk", "left_semi"),
                                links, store.read("dim_customer"))
    replace_keys("fct_orders", orders, "order_pk", facts)
    for mart in ("pit_customer", "dim_customer", "fct_orders"):
        warehouse._record_inputs(mart)


def stored_landing(store: TableStore, landing: Landing) -> Landing:
    """The landing tables as tables of a store, where rows can be taken out and added."""
    for n in LANDING_TABLES:
        store.overwrite(n, landing[n])
    return reread(store, landing)


def reread(store: TableStore, landing: Landing) -> Landing:
    """The stored landing tables as they are now."""
    return _with(landing, {n: store.read(n) for n in LANDING_TABLES})


def withdraw(warehouse: Warehouse, faulty: Column) -> dict[str, DataFrame]:
    """Remove faulty rows from all stored landing tables and from the warehouse; returns the removed rows."""
    before = warehouse.landing
    removed = {n: before[n].filter(faulty) for n in LANDING_TABLES}
    for n in LANDING_TABLES:
        warehouse.store.delete_where(n, faulty)
    warehouse.landing = reread(warehouse.store, before)
    correct(warehouse, before, removed)
    return removed


def deliver_late(warehouse: Warehouse, rows: Mapping[str, DataFrame]) -> None:
    """Land rows behind loads that are already in the warehouse, and correct what they change."""
    before = warehouse.landing
    for n, df in rows.items():
        warehouse.store.append(n, df)
    warehouse.landing = reread(warehouse.store, before)
    correct(warehouse, before, rows)


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Blank the personal data of customers (c_custkey) in the landing table and in all stored tables.

    Their orders stay.  Readers of the store see only the corrected tables; the files of earlier generations are left to
    whoever owns the storage, to be deleted with its retention rules.
    """
    before = warehouse.landing
    rows = before["src_customer"]
    chosen = rows.join(customers.select("c_custkey"), "c_custkey", "left_semi").select(*rows.columns)
    blank = {c: F.lit(None).cast("string") for c in ("c_address", "c_phone", "c_comment")} | {"c_name": F.lit("ERASED")}
    kept = rows.join(customers.select("c_custkey"), "c_custkey", "left_anti").select(*rows.columns)
    warehouse.store.overwrite("src_customer", kept.unionByName(chosen.withColumns(blank)))
    warehouse.landing = reread(warehouse.store, before)
    correct(warehouse, before, {"src_customer": chosen})


def differences(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], names: Iterable[str],
                ignore: Iterable[str] = ("updated_at",)) -> DataFrame:
    """Per table, how many rows ``after`` lacks, has in addition, and has; rows repeat as often as they do."""
    return union_all([
        row_changes(before[n], after[n], ignore, day="as_of_date" if n == "pit_customer" else None).select(
            F.lit(n).alias("table_name"), "*") for n in names])
