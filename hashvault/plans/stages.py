"""Raw stages and stages of the order-management warehouse.

``raw_orders`` denormalises each order delivery with its same-load lines and
same-load customer record plus the customer's nation and region;
``raw_inventory`` pairs ordered part-supplier stock with supplier, part and
geography; ``raw_transactions`` derives one payment per order delivery.  The
``v_stg_*`` stages add derived columns, hash keys and hashdiffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_bucket
from hashvault.operators.common import pick_per_key
from hashvault.operators.staging import HashDiff, StageSpec, stage
from hashvault.sources.landing import Landing


ORDERS_SOURCE = "TPCH-ORDERS"
INVENTORY_SOURCE = "TPCH-INVENTORY"
TRANSACTIONS_SOURCE = "RAW_TRANSACTIONS"

RAW_ORDERS_COLUMNS = [
    "orderkey", "partkey", "supplierkey", "linenumber", "quantity", "extendedprice", "discount", "tax",
    "returnflag", "linestatus", "shipdate", "commitdate", "receiptdate", "shipinstruct", "shipmode",
    "line_comment", "customerkey", "orderstatus", "totalprice", "orderdate", "orderpriority", "clerk",
    "shippriority", "order_comment", "load_date", "customer_name", "customer_address", "customer_nation_key",
    "customer_phone", "customer_accbal", "customer_mktsegment", "customer_comment", "customer_nation_name",
    "customer_region_key", "customer_nation_comment", "customer_region_name", "customer_region_comment",
]

# Columns that raw_orders takes from the order line, apart from the order key.
LINE_COLUMNS = RAW_ORDERS_COLUMNS[1:RAW_ORDERS_COLUMNS.index("customerkey")]
# Columns that it takes from the customer record and its geography.
CUSTOMER_COLUMNS = RAW_ORDERS_COLUMNS[RAW_ORDERS_COLUMNS.index("customer_name"):]

RAW_INVENTORY_COLUMNS = [
    "partkey", "supplierkey", "availqty", "supplycost", "part_supply_comment", "supplier_name",
    "supplier_address", "supplier_nation_key", "supplier_phone", "supplier_acctbal", "supplier_comment",
    "part_name", "part_mfgr", "part_brand", "part_type", "part_size", "part_container", "part_retailprice",
    "part_comment", "supplier_nation_name", "supplier_nation_comment", "supplier_region_key",
    "supplier_region_name", "supplier_region_comment", "load_date",
]


def _geography(landing: Landing, prefix: str) -> DataFrame:
    """Every nation row with its region's columns, keyed by nation code.

    Nations and regions are small files, which Spark broadcasts by their size.
    """
    nation = landing["src_nation"].select(
        F.col("n_nationkey").alias("_nk"),
        F.col("n_name").alias("_nation_name"),
        F.col("n_regionkey").alias("_region_key"),
        F.col("n_comment").alias("_nation_comment"),
    )
    region = landing["src_region"].select(
        F.col("r_regionkey").alias("_region_key"),
        F.col("r_name").alias("_region_name"),
        F.col("r_comment").alias("_region_comment"),
    )
    geo = nation.join(region, "_region_key", "left")
    return geo.select(
        "_nk",
        F.col("_nation_name").alias(f"{prefix}_nation_name"),
        F.col("_region_key").alias(f"{prefix}_region_key"),
        F.col("_nation_comment").alias(f"{prefix}_nation_comment"),
        F.col("_region_name").alias(f"{prefix}_region_name"),
        F.col("_region_comment").alias(f"{prefix}_region_comment"),
    )


def same_load_customers(landing: Landing) -> DataFrame:
    """One customer record per (key, load date): the lowest in its other columns, NULLs last.

    Few customers have several records in a load, so the rows are dealt first: sorting all that a task reads, to reduce
    them ahead of the shuffle, would save nothing.
    """
    keys = ["c_custkey", "load_date"]
    return pick_per_key(landing["src_customer"].repartition(*keys), keys, [])


def _orders(landing: Landing, customers: bool) -> DataFrame:
    """Each order delivery, its key as ``_okey``, with its same-load customer and geography if asked for."""
    o = landing["src_orders"]
    orders = o.select(
        F.col("o_orderkey").alias("_okey"),
        F.col("o_custkey").alias("customerkey"),
        F.col("o_orderstatus").alias("orderstatus"),
        F.col("o_totalprice").alias("totalprice"),
        F.col("o_orderdate").alias("orderdate"),
        F.col("o_orderpriority").alias("orderpriority"),
        F.col("o_clerk").alias("clerk"),
        F.col("o_shippriority").alias("shippriority"),
        F.col("o_comment").alias("order_comment"),
        F.col("load_date"),
    )
    if not customers:
        return orders
    c = same_load_customers(landing).select(
        F.col("c_custkey").alias("customerkey"),
        F.col("load_date"),
        F.col("c_name").alias("customer_name"),
        F.col("c_address").alias("customer_address"),
        F.col("c_nationkey").alias("customer_nation_key"),
        F.col("c_phone").alias("customer_phone"),
        F.col("c_acctbal").alias("customer_accbal"),
        F.col("c_mktsegment").alias("customer_mktsegment"),
        F.col("c_comment").alias("customer_comment"),
    )
    geo = _geography(landing, "customer")
    return orders.join(c, ["customerkey", "load_date"], "left").join(
        geo, F.col("customer_nation_key") == F.col("_nk"), "left"
    ).drop("_nk")


def order_deliveries(landing: Landing, customers: bool = True) -> DataFrame:
    """The rows of :func:`raw_orders` without their line columns, each order delivery once.

    Its ``orderkey`` is likewise missing if no line arrived with the order.
    """
    with_lines = landing["src_lineitem"].select(
        F.col("l_orderkey").alias("_okey"), "load_date", F.col("l_orderkey").alias("orderkey")).distinct()
    return _orders(landing, customers).join(with_lines, ["_okey", "load_date"], "left").select(
        *[c for c in _raw_columns(customers) if c not in LINE_COLUMNS])


def _raw_columns(customers: bool) -> list[str]:
    return [c for c in RAW_ORDERS_COLUMNS if customers or c not in CUSTOMER_COLUMNS]


def raw_orders(landing: Landing, customers: bool = True) -> DataFrame:
    """Each order delivery with its same-load lines (or one line-less row) and customer.

    Without ``customers`` the columns of the customer and its geography are left out, and with them the joins; a row
    then no longer repeats for each version of the customer's nation and region.

    Orders meet their customer first and their lines last, so the largest input
    is shuffled once, on (order key, load date).
    """
    lines = landing["src_lineitem"].select(
        F.col("l_orderkey").alias("_lkey"),
        F.col("load_date").alias("_lload"),
        F.col("l_orderkey").alias("orderkey"),
        F.col("l_partkey").alias("partkey"),
        F.col("l_suppkey").alias("supplierkey"),
        F.col("l_linenumber").alias("linenumber"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extendedprice"),
        F.col("l_discount").alias("discount"),
        F.col("l_tax").alias("tax"),
        F.col("l_returnflag").alias("returnflag"),
        F.col("l_linestatus").alias("linestatus"),
        F.col("l_shipdate").alias("shipdate"),
        F.col("l_commitdate").alias("commitdate"),
        F.col("l_receiptdate").alias("receiptdate"),
        F.col("l_shipinstruct").alias("shipinstruct"),
        F.col("l_shipmode").alias("shipmode"),
        F.col("l_comment").alias("line_comment"),
    )
    # The line table is the largest input and grows with the data: a shuffle join on
    # (order key, load date) keeps it partitioned, whatever its compressed file size.
    joined = _orders(landing, customers).join(
        lines.hint("merge"),
        (F.col("_okey") == F.col("_lkey")) & (F.col("load_date") == F.col("_lload")),
        "left",
    )
    return joined.select(*_raw_columns(customers))


def raw_inventory(landing: Landing, orders: DataFrame | None = None, distinct_orders: bool = False) -> DataFrame:
    """Ordered part-supplier stock with every supplier, part, nation and region version.

    ``orders`` is ``raw_orders``.  Every (stock row, ordering row) pair is kept,
    dated by the ordering row.  With ``distinct_orders`` each (part, supplier,
    load date) of the orders counts once: the vault loaders reduce to one row
    per key and day anyway, so they read this much smaller input.

    Stock meets its supplier and part first and the ordering rows last: these are far more, and carry three columns.
    """
    r = (orders if orders is not None else raw_orders(landing)).select(
        F.col("partkey").alias("_p"), F.col("supplierkey").alias("_s"), "load_date"
    ).filter(F.col("_p").isNotNull() & F.col("_s").isNotNull())
    if distinct_orders:
        r = r.distinct()
    ps = landing["src_partsupp"].select(
        F.col("ps_partkey").alias("partkey"),
        F.col("ps_suppkey").alias("supplierkey"),
        F.col("ps_availqty").alias("availqty"),
        F.col("ps_supplycost").alias("supplycost"),
        F.col("ps_comment").alias("part_supply_comment"),
    )
    supplier = landing["src_supplier"].select(
        F.col("s_suppkey").alias("_sk"),
        F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"),
        F.col("s_nationkey").alias("supplier_nation_key"),
        F.col("s_phone").alias("supplier_phone"),
        F.col("s_acctbal").alias("supplier_acctbal"),
        F.col("s_comment").alias("supplier_comment"),
    )
    part = landing["src_part"].select(
        F.col("p_partkey").alias("_pk"),
        F.col("p_name").alias("part_name"),
        F.col("p_mfgr").alias("part_mfgr"),
        F.col("p_brand").alias("part_brand"),
        F.col("p_type").alias("part_type"),
        F.col("p_size").alias("part_size"),
        F.col("p_container").alias("part_container"),
        F.col("p_retailprice").alias("part_retailprice"),
        F.col("p_comment").alias("part_comment"),
    )
    geo = _geography(landing, "supplier")
    out = (
        ps.join(supplier, F.col("supplierkey") == F.col("_sk"), "left")
        .join(part, F.col("partkey") == F.col("_pk"), "left")
        .join(geo, F.col("supplier_nation_key") == F.col("_nk"), "left")
        .join(r, (F.col("partkey") == F.col("_p")) & (F.col("supplierkey") == F.col("_s")), "inner")
    )
    return out.select(*RAW_INVENTORY_COLUMNS)


def raw_transactions(landing: Landing) -> DataFrame:
    """One payment per order delivery, 20 days after the order date.

    The 24-digit transaction number concatenates order key, customer key and
    order date (``yyyyMMdd``), cut or zero-padded on the right to 24 digits.  The
    debit/credit type is a stable hash bucket of the order key: 0 is DR, 1 is CR.
    """
    o = landing["src_orders"]
    number = F.rpad(
        F.concat(o["o_orderkey"].cast("string"), o["o_custkey"].cast("string"),
                 F.date_format("o_orderdate", "yyyyMMdd")),
        24, "0",
    ).cast("decimal(38,0)")
    kind = F.when(hash_bucket(F.col("o_orderkey"), 2) == 0, F.lit("DR")).otherwise(F.lit("CR"))
    return o.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
        F.date_add("o_orderdate", 20).alias("transaction_date"),
        number.alias("transaction_number"),
        F.col("o_totalprice").alias("amount"),
        kind.alias("type"),
        F.col("load_date"),
    )


def _names(*cols: str) -> dict[str, str]:
    return {c: c for c in cols}


# What the orders stage derives and hashes.
ORDERS_STAGE = StageSpec(
    derived={
        "customer_key": "customerkey",
        "nation_key": "customer_nation_key",
        "region_key": "customer_region_key",
        "record_source": f"!{ORDERS_SOURCE}",
        "effective_from": "orderdate",
    },
    hash_keys={
        "customer_pk": ["customer_key"],
        "link_customer_nation_pk": ["customer_key", "customer_nation_key"],
        "customer_nation_pk": ["customer_nation_key"],
        "nation_pk": ["customer_nation_key"],
        "customer_region_pk": ["customer_region_key"],
        "region_pk": ["customer_region_key"],
        "nation_region_pk": ["customer_nation_key", "customer_region_key"],
        "order_pk": ["orderkey"],
        "order_customer_pk": ["customer_key", "orderkey"],
        "lineitem_pk": ["orderkey", "linenumber"],
        "link_lineitem_order_pk": ["orderkey", "orderkey", "linenumber"],
        "part_pk": ["partkey"],
        "supplier_pk": ["supplierkey"],
        "inventory_pk": ["partkey", "supplierkey"],
        "inventory_allocation_pk": ["linenumber", "partkey", "supplierkey"],
    },
    hashdiffs={
        "customer_hashdiff": HashDiff(_names(
            "customer_key", "customer_name", "customer_address", "customer_phone", "customer_accbal",
            "customer_mktsegment", "customer_comment")),
        "customer_nation_hashdiff": HashDiff(_names(
            "customer_nation_key", "customer_nation_name", "customer_nation_comment")),
        "customer_region_hashdiff": HashDiff(_names(
            "customer_region_key", "customer_region_name", "customer_region_comment")),
        "lineitem_hashdiff": HashDiff(_names(
            "orderkey", "linenumber", "commitdate", "discount", "extendedprice", "line_comment", "linestatus",
            "quantity", "receiptdate", "returnflag", "shipdate", "shipinstruct", "shipmode", "tax")),
        "order_hashdiff": HashDiff(_names(
            "orderkey", "clerk", "order_comment", "orderdate", "orderpriority", "orderstatus", "shippriority",
            "totalprice")),
    },
)

# What the inventory stage derives and hashes.
INVENTORY_STAGE = StageSpec(
    derived={
        "nation_key": "supplier_nation_key",
        "region_key": "supplier_region_key",
        "record_source": f"!{INVENTORY_SOURCE}",
        "effective_from": "load_date",
    },
    hash_keys={
        "supplier_pk": ["supplierkey"],
        "supplier_nation_pk": ["supplier_nation_key"],
        "nation_pk": ["supplier_nation_key"],
        "supplier_region_pk": ["supplier_region_key"],
        "region_pk": ["supplier_region_key"],
        "nation_region_pk": ["supplier_nation_key", "supplier_region_key"],
        "link_supplier_nation_pk": ["supplierkey", "supplier_nation_key"],
        "part_pk": ["partkey"],
        "inventory_pk": ["partkey", "supplierkey"],
    },
    hashdiffs={
        "supplier_hashdiff": HashDiff(_names(
            "supplierkey", "supplier_acctbal", "supplier_address", "supplier_phone", "supplier_comment",
            "supplier_name")),
        "part_hashdiff": HashDiff(_names(
            "partkey", "part_brand", "part_comment", "part_container", "part_mfgr", "part_name",
            "part_retailprice", "part_size", "part_type")),
        "supplier_region_hashdiff": HashDiff(_names(
            "supplier_region_key", "supplier_region_comment", "supplier_region_name")),
        "supplier_nation_hashdiff": HashDiff(_names(
            "supplier_nation_key", "supplier_nation_comment", "supplier_nation_name")),
        "inventory_hashdiff": HashDiff(_names(
            "partkey", "supplierkey", "availqty", "part_supply_comment", "supplycost")),
    },
)

# What the transactions stage derives and hashes; its load date is the day after the payment.
TRANSACTIONS_STAGE = StageSpec(
    derived={
        "record_source": f"!{TRANSACTIONS_SOURCE}",
        "load_date": "date_add(transaction_date, 1)",
        "effective_from": "transaction_date",
    },
    hash_keys={
        "transaction_pk": ["customer_id", "transaction_number"],
        "customer_pk": ["customer_id"],
        "order_pk": ["order_id"],
    },
)


def v_stg_orders(landing: Landing) -> DataFrame:
    return stage(raw_orders(landing), ORDERS_STAGE)


def v_stg_inventory(landing: Landing, orders: DataFrame | None = None, distinct_orders: bool = False) -> DataFrame:
    return stage(raw_inventory(landing, orders, distinct_orders), INVENTORY_STAGE)


def v_stg_transactions(landing: Landing) -> DataFrame:
    return stage(raw_transactions(landing), TRANSACTIONS_STAGE)
