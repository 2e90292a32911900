"""The raw-vault models of the order-management warehouse, declared as data.

Each spec names its stage(s), keys and payload; :func:`build_model` turns a
spec plus staged DataFrames (and optionally the stored table) into the rows
to write.  Stages are referred to as ``orders``, ``inventory`` and
``transactions``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from hashvault.operators.vault import Source, hub, link, satellite, transactional_link
from hashvault.plans.stages import INVENTORY_SOURCE, ORDERS_SOURCE


@dataclass(frozen=True)
class HubSpec:
    pk: str
    nk: tuple[str, ...]
    stages: tuple[str, ...]
    # Staged column feeding each natural key, per stage, where it differs.
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    # The key has only a few staged rows, so they are dealt by key once.
    deal_by_key: bool = False


@dataclass(frozen=True)
class LinkSpec:
    pk: str
    fks: tuple[str, ...]
    stages: tuple[str, ...]
    required: tuple[str, ...] = ()
    deal_by_key: bool = False


@dataclass(frozen=True)
class SatSpec:
    pk: str
    hashdiff: str
    payload: tuple[str, ...]
    stage: str
    required: tuple[str, ...] = ()
    # The key has only a few staged rows, so they are dealt by key once.
    deal_by_key: bool = False


@dataclass(frozen=True)
class TLinkSpec:
    pk: str
    fks: tuple[str, ...]
    payload: tuple[str, ...]
    stage: str
    tie_break: tuple[str, ...] = ()


STAGE_SOURCES = {"orders": ORDERS_SOURCE, "inventory": INVENTORY_SOURCE}

HUBS: dict[str, HubSpec] = {
    "hub_customer": HubSpec("customer_pk", ("customerkey",), ("orders",)),
    "hub_order": HubSpec("order_pk", ("orderkey",), ("orders",), deal_by_key=True),
    "hub_lineitem": HubSpec("lineitem_pk", ("orderkey", "linenumber"), ("orders",), deal_by_key=True),
    "hub_part": HubSpec("part_pk", ("partkey",), ("orders", "inventory")),
    "hub_supplier": HubSpec("supplier_pk", ("supplierkey",), ("orders", "inventory")),
    "hub_nation": HubSpec("nation_pk", ("nation_key",), ("orders", "inventory")),
    "hub_region": HubSpec("region_pk", ("region_key",), ("orders", "inventory")),
}

LINKS: dict[str, LinkSpec] = {
    "link_customer_order": LinkSpec("order_customer_pk", ("customer_pk", "order_pk"), ("orders",),
                                    ("customerkey", "orderkey"), deal_by_key=True),
    "link_customer_nation": LinkSpec("link_customer_nation_pk", ("customer_pk", "nation_pk"), ("orders",),
                                     ("customerkey", "customer_nation_key")),
    "link_order_lineitem": LinkSpec("link_lineitem_order_pk", ("order_pk", "lineitem_pk"), ("orders",),
                                    ("orderkey", "linenumber"), deal_by_key=True),
    "link_inventory": LinkSpec("inventory_pk", ("supplier_pk", "part_pk"), ("inventory",),
                               ("partkey", "supplierkey")),
    "link_inventory_allocation": LinkSpec(
        "inventory_allocation_pk", ("part_pk", "supplier_pk", "lineitem_pk"), ("orders",),
        ("orderkey", "linenumber", "partkey", "supplierkey")),
    "link_nation_region": LinkSpec("nation_region_pk", ("nation_pk", "region_pk"), ("orders", "inventory"),
                                   ("nation_key", "region_key")),
    "link_supplier_nation": LinkSpec("link_supplier_nation_pk", ("supplier_pk", "nation_pk"), ("inventory",),
                                     ("supplierkey", "supplier_nation_key")),
}

SATELLITES: dict[str, SatSpec] = {
    "sat_order_customer_details": SatSpec(
        "customer_pk", "customer_hashdiff",
        ("customer_name", "customer_address", "customer_phone", "customer_accbal", "customer_mktsegment",
         "customer_comment"), "orders", ("customerkey",)),
    "sat_order_cust_nation_details": SatSpec(
        "customer_pk", "customer_nation_hashdiff", ("customer_nation_name", "customer_nation_comment"),
        "orders", ("customerkey",)),
    "sat_order_cust_region_details": SatSpec(
        "customer_pk", "customer_region_hashdiff", ("customer_region_name", "customer_region_comment"),
        "orders", ("customerkey",)),
    "sat_order_order_details": SatSpec(
        "order_pk", "order_hashdiff",
        ("orderstatus", "totalprice", "orderdate", "orderpriority", "clerk", "shippriority", "order_comment"),
        "orders", ("orderkey",), deal_by_key=True),
    "sat_order_lineitem_details": SatSpec(
        "lineitem_pk", "lineitem_hashdiff",
        ("commitdate", "discount", "extendedprice", "line_comment", "quantity", "receiptdate", "returnflag",
         "shipdate", "shipinstruct", "shipmode", "tax"), "orders", ("orderkey", "linenumber"), deal_by_key=True),
    "sat_inv_inventory_details": SatSpec(
        "inventory_pk", "inventory_hashdiff", ("availqty", "supplycost", "part_supply_comment"), "inventory",
        deal_by_key=True),
    "sat_inv_part_details": SatSpec(
        "part_pk", "part_hashdiff",
        ("part_name", "part_mfgr", "part_brand", "part_type", "part_size", "part_container", "part_retailprice",
         "part_comment"), "inventory", ("partkey",)),
    "sat_inv_supplier_details": SatSpec(
        "supplier_pk", "supplier_hashdiff",
        ("supplier_address", "supplier_phone", "supplier_acctbal", "supplier_name", "supplier_comment"),
        "inventory", ("supplierkey",)),
    "sat_inv_supp_nation_details": SatSpec(
        "supplier_pk", "supplier_nation_hashdiff", ("supplier_nation_name", "supplier_nation_comment"),
        "inventory", ("supplierkey",)),
    "sat_inv_supp_region_details": SatSpec(
        "supplier_pk", "supplier_region_hashdiff", ("supplier_region_name", "supplier_region_comment"),
        "inventory", ("supplierkey",)),
}

T_LINKS: dict[str, TLinkSpec] = {
    "t_link_transactions": TLinkSpec(
        "transaction_pk", ("customer_pk", "order_pk"),
        ("transaction_number", "transaction_date", "type", "amount"), "transactions", ("amount",)),
}

RAW_VAULT_MODELS: tuple[str, ...] = (*HUBS, *LINKS, *SATELLITES, *T_LINKS)


def _required(df: DataFrame, cols) -> DataFrame:
    from pyspark.sql import functions as F

    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def build_model(name: str, stages: dict[str, DataFrame], existing: DataFrame | None = None) -> DataFrame:
    """Rows to write for one raw-vault model (all of it, or what ``existing`` lacks)."""
    if name in HUBS:
        spec = HUBS[name]
        sources = [Source(stages[s], STAGE_SOURCES[s], spec.columns.get(s)) for s in spec.stages]
        return hub(sources, spec.pk, list(spec.nk), existing=existing, deal_by_key=spec.deal_by_key)
    if name in LINKS:
        spec = LINKS[name]
        sources = [Source(_required(stages[s], spec.required), STAGE_SOURCES[s]) for s in spec.stages]
        return link(sources, spec.pk, list(spec.fks), existing=existing, deal_by_key=spec.deal_by_key)
    if name in SATELLITES:
        spec = SATELLITES[name]
        df = _required(stages[spec.stage], spec.required)
        return satellite(df, spec.pk, spec.hashdiff, list(spec.payload), existing=existing,
                         deal_by_key=spec.deal_by_key)
    if name in T_LINKS:
        spec = T_LINKS[name]
        return transactional_link(stages[spec.stage], spec.pk, list(spec.fks), list(spec.payload),
                                  existing=existing, tie_break=list(spec.tie_break))
    raise KeyError(name)


def model_columns(name: str) -> dict[str, set[str]]:
    """Stage columns each stage must provide for one raw-vault model."""
    common = {"load_date", "record_source"}
    if name in HUBS:
        spec = HUBS[name]
        return {st: {spec.pk, *spec.nk, *common} for st in spec.stages}
    if name in LINKS:
        spec = LINKS[name]
        return {st: {spec.pk, *spec.fks, *spec.required, *common} for st in spec.stages}
    if name in SATELLITES:
        spec = SATELLITES[name]
        return {spec.stage: {spec.pk, spec.hashdiff, *spec.payload, *spec.required, "effective_from", *common}}
    if name in T_LINKS:
        spec = T_LINKS[name]
        return {spec.stage: {spec.pk, *spec.fks, *spec.payload, "effective_from", *common}}
    raise KeyError(name)
