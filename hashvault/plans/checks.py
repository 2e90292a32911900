"""The warehouse's data checks: declared column checks plus twelve cross-layer checks.

Declared checks follow from the model specs by rule:

* hubs: key unique; key, natural keys, load date and record source not null;
* links: key unique; key, hub keys, load date, record source not null; every
  hub key resolves to its hub;
* satellites: (key, load date) unique; key, hashdiff, load date, effective
  date and record source not null; the key resolves to its parent hub or link;
* transactional link: key unique; keys, load date, record source not null;
  hub keys resolve;
* spine, PIT, dimension and fact: their keys unique and not null, pointers and
  fact keys resolve, and a version never ends before it starts.

Each cross-layer check returns violating rows (empty means pass).  The suite
report counts failures of every check; the not-null checks of one table share
one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_key
from hashvault.operators import quality as dq
from hashvault.operators.common import union_all
from hashvault.operators.marts import UNKNOWN_MEMBER
from hashvault.operators.temporal import GHOST_LDTS
from hashvault.plans import stages as stg
from hashvault.plans.models import HUBS, LINKS, SATELLITES, T_LINKS
from hashvault.plans.warehouse import CUSTOMER_SAT, Warehouse

# Tolerance of the fact-against-satellite revenue check.
REVENUE_TOLERANCE = 0.0183

# Which hub each hash key column points at.
HUB_OF_KEY = {spec.pk: name for name, spec in HUBS.items()}
PARENT_OF_KEY = {**HUB_OF_KEY, LINKS["link_inventory"].pk: "link_inventory"}


# -- cross-layer checks ---------------------------------------------------------------

def staging_to_hub(wh: Warehouse) -> DataFrame:
    """Staged customers missing from the customer hub."""
    staged = stg.raw_orders(wh.landing).select(hash_key("customerkey").alias("customer_pk"))
    return dq.uncovered(staged, wh.read("hub_customer"), "customer_pk")


def hub_has_satellite(wh: Warehouse) -> DataFrame:
    """Customer hub keys without a customer satellite row."""
    return wh.read("hub_customer").select("customer_pk", "customerkey").join(
        wh.read(CUSTOMER_SAT).select("customer_pk"), "customer_pk", "left_anti")


def pit_covers_hub(wh: Warehouse) -> DataFrame:
    """Customer hub keys missing from the PIT."""
    return dq.uncovered(wh.read("hub_customer"), wh.read("pit_customer"), "customer_pk")


def dim_covers_pit(wh: Warehouse) -> DataFrame:
    """Customers with a real version in the PIT but no dimension row."""
    real = F.col(f"{CUSTOMER_SAT}_ldts") != F.lit(GHOST_LDTS).cast("timestamp_ntz")
    return dq.uncovered(wh.read("pit_customer"), wh.read("dim_customer"), "customer_pk", where=real)


def link_hub_integrity(wh: Warehouse) -> DataFrame:
    """Customer-order link rows whose customer or order is missing from its hub."""
    return dq.orphans(wh.read("link_customer_order"),
                      {"customer_pk": wh.read("hub_customer"), "order_pk": wh.read("hub_order")},
                      ["order_customer_pk", "customer_pk", "order_pk"])


def tlink_hub_integrity(wh: Warehouse) -> DataFrame:
    """Payment events whose customer or order is missing from its hub."""
    return dq.orphans(wh.read("t_link_transactions"),
                      {"customer_pk": wh.read("hub_customer"), "order_pk": wh.read("hub_order")},
                      ["transaction_pk", "customer_pk", "order_pk"])


def fact_has_customer(wh: Warehouse) -> DataFrame:
    """Facts with a NULL customer dimension key."""
    return dq.not_null(wh.read("fct_orders"), "customer_sk", ["order_sk", "order_pk"])


def fact_dim_integrity(wh: Warehouse) -> DataFrame:
    """Facts whose customer key points at no dimension row, apart from the UNKNOWN member."""
    return dq.relationships(wh.read("fct_orders"), "customer_sk", wh.read("dim_customer"), "customer_sk",
                            where=F.col("customer_sk") != F.lit(UNKNOWN_MEMBER), keep=["order_sk", "customer_sk"])


def single_current(wh: Warehouse) -> DataFrame:
    """Customers with more than one current dimension row."""
    return dq.single_current(wh.read("dim_customer"), "customer_pk")


def no_validity_gaps(wh: Warehouse) -> DataFrame:
    """Dimension versions whose end is not the next version's start."""
    return dq.no_gaps(wh.read("dim_customer"), "customer_pk")


def count_consistency(wh: Warehouse) -> DataFrame:
    """One row when distinct staged orders, order hub rows and fact rows disagree in number."""
    staged = stg.raw_orders(wh.landing).select(hash_key("orderkey").alias("order_pk"))
    return dq.counts_match(
        {"order_count": F.count_distinct("order_pk"), "hub_count": F.count(F.lit(1)),
         "fct_count": F.count(F.lit(1))},
        {"order_count": staged, "hub_count": wh.read("hub_order"), "fct_count": wh.read("fct_orders")},
        "staging",
    )


def revenue_match(wh: Warehouse) -> DataFrame:
    """One row when fact revenue and the sum over all order-satellite versions differ beyond tolerance."""
    out = dq.sums_match(wh.read("fct_orders"), "total_price", wh.read("sat_order_order_details"), "totalprice",
                        REVENUE_TOLERANCE, names=("fct_total", "sat_total"))
    return out.select(F.col("fct_total").cast("decimal(22,2)"), F.col("sat_total").cast("decimal(22,2)"),
                      F.col("difference").cast("decimal(23,2)"))


CROSS_LAYER_CHECKS = {
    "staged_customers_in_hub": staging_to_hub,
    "hub_customers_have_satellite": hub_has_satellite,
    "pit_covers_hub": pit_covers_hub,
    "dim_covers_pit": dim_covers_pit,
    "link_keys_in_hubs": link_hub_integrity,
    "tlink_keys_in_hubs": tlink_hub_integrity,
    "facts_have_customer_key": fact_has_customer,
    "fact_keys_in_dimension": fact_dim_integrity,
    "single_current_version": single_current,
    "no_validity_gaps": no_validity_gaps,
    "order_counts_agree": count_consistency,
    "revenue_matches": revenue_match,
}


# -- declared checks --------------------------------------------------------------------

def declared_checks() -> list[tuple]:
    """(kind, table, columns, parent table, parent column, condition) of every declared check."""
    out: list[tuple] = []
    for name, spec in HUBS.items():
        out.append(("unique", name, (spec.pk,), None, None, None))
        for c in (spec.pk, *spec.nk, "load_date", "record_source"):
            out.append(("not_null", name, (c,), None, None, None))
    for name, spec in LINKS.items():
        out.append(("unique", name, (spec.pk,), None, None, None))
        for c in (spec.pk, *spec.fks, "load_date", "record_source"):
            out.append(("not_null", name, (c,), None, None, None))
        for fk in spec.fks:
            out.append(("relationships", name, (fk,), HUB_OF_KEY[fk], fk, None))
    for name, spec in SATELLITES.items():
        out.append(("unique_combination", name, (spec.pk, "load_date"), None, None, None))
        for c in (spec.pk, spec.hashdiff, "load_date", "effective_from", "record_source"):
            out.append(("not_null", name, (c,), None, None, None))
        out.append(("relationships", name, (spec.pk,), PARENT_OF_KEY[spec.pk], spec.pk, None))
    for name, spec in T_LINKS.items():
        out.append(("unique", name, (spec.pk,), None, None, None))
        for c in (spec.pk, *spec.fks, "effective_from", "load_date", "record_source"):
            out.append(("not_null", name, (c,), None, None, None))
        for fk in spec.fks:
            out.append(("relationships", name, (fk,), HUB_OF_KEY[fk], fk, None))
    out.append(("unique", "as_of_date", ("as_of_date",), None, None, None))
    out.append(("not_null", "as_of_date", ("as_of_date",), None, None, None))
    out.append(("unique_combination", "pit_customer", ("customer_pk", "as_of_date"), None, None, None))
    for c in ("customer_pk", "as_of_date", f"{CUSTOMER_SAT}_pk", f"{CUSTOMER_SAT}_ldts"):
        out.append(("not_null", "pit_customer", (c,), None, None, None))
    out.append(("relationships", "pit_customer", ("customer_pk",), "hub_customer", "customer_pk", None))
    out.append(("unique", "dim_customer", ("customer_sk",), None, None, None))
    for c in ("customer_sk", "customer_pk", "valid_from", "valid_to", "is_current"):
        out.append(("not_null", "dim_customer", (c,), None, None, None))
    out.append(("expression", "dim_customer", ("valid_to",), None, None, "valid_to >= valid_from"))
    out.append(("unique", "fct_orders", ("order_sk",), None, None, None))
    for c in ("order_sk", "order_pk", "customer_sk", "total_price"):
        out.append(("not_null", "fct_orders", (c,), None, None, None))
    out.append(("relationships", "fct_orders", ("customer_sk",), "dim_customer", "customer_sk",
                f"customer_sk != '{UNKNOWN_MEMBER}'"))
    return out


def _check_name(kind, table, cols) -> str:
    return f"{kind}__{table}__{'__'.join(cols)}"


def suite_report(wh: Warehouse) -> DataFrame:
    """Failure count of every declared and cross-layer check: (check_name, table_name, kind, failures)."""
    checks = declared_checks()
    parts: list[DataFrame] = []
    by_table: dict[str, dict[str, object]] = {}
    tables = {}

    def table(n):
        if n not in tables:
            tables[n] = wh.read(n)
        return tables[n]

    for kind, name, cols, parent, pcol, cond in checks:
        label = _check_name(kind, name, cols)
        if kind == "not_null":
            by_table.setdefault(name, {})[label] = F.col(cols[0]).isNull()
        elif kind == "expression":
            by_table.setdefault(name, {})[label] = ~F.expr(cond)
        elif kind in ("unique", "unique_combination"):
            failures = dq.unique(table(name), *cols).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(label).alias("check_name"), F.lit(name).alias("table_name"),
                                         F.lit(kind).alias("kind"), "failures"))
        elif kind == "relationships":
            where = F.expr(cond) if cond else None
            failures = dq.relationships(table(name), cols[0], table(parent), pcol, where=where).agg(
                F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(label).alias("check_name"), F.lit(name).alias("table_name"),
                                         F.lit(kind).alias("kind"), "failures"))
    for name, conds in by_table.items():
        counted = dq.count_failures(table(name), conds)
        parts.append(counted.select("check_name", F.lit(name).alias("table_name"),
                                    F.when(F.col("check_name").startswith("expression"), F.lit("expression"))
                                    .otherwise(F.lit("not_null")).alias("kind"), "failures"))
    for label, check in CROSS_LAYER_CHECKS.items():
        failures = check(wh).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(failures.select(F.lit(label).alias("check_name"), F.lit("cross_layer").alias("table_name"),
                                     F.lit("singular").alias("kind"), "failures"))
    return union_all(parts).select("check_name", "table_name", "kind", F.col("failures").cast("long"))
