"""Named jobs over one folder of landing tables, each returning a DataFrame.

Every function takes ``(spark, folder)``: the folder holds the eight landing
tables as ``<name>.parquet``.  Jobs that store tables write them to a fresh
store under the session's shared folder (``spark.checkpoint.dir``) and return
a read of what they stored, so the result is cut from the lineage that built
it.  The parameters of the demonstration jobs (cut-off day, load day, name
pattern, sample size) are module constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_key, hashdiff, surrogate_key
from hashvault.operators import quality as dq
from hashvault.operators.common import latest_per_key, pick_per_key, row_positions, union_all
from hashvault.operators.marts import scd2, versions_on_spine
from hashvault.operators.temporal import GHOST_LDTS, DateSpine, asof_join, pit_changes, resolve
from hashvault.plans import checks, corrections
from hashvault.plans import stages as stg
from hashvault.plans.warehouse import (
    ALL_MODELS, CUSTOMER_ATTRS, CUSTOMER_SAT, DEFAULT_SPINE, Warehouse,
)
from hashvault.sources import landing as land
from hashvault.sources.keyed import KeyedTable
from hashvault.sources.landing import LANDING_TABLES, Landing
from hashvault.sources.tables import TableStore, new_store_root

# Stored state for incremental jobs: everything landed up to and including this day.
CUT_OFF = dt.date(1995, 12, 31)
# The load day the audit, listing and delete jobs look at.
AUDIT_DAY = dt.date(1995, 6, 17)
# First and last day of the loads that turn out to be faulty.
FAULTY_LOADS = (dt.date(1995, 6, 1), dt.date(1995, 6, 30))
# Customers without an order since this day have their personal data erased.
RECENT_ORDERS_FROM = dt.date(1996, 1, 1)
# New load dates used by the landing jobs.
SNAPSHOT_LOAD = dt.date(1999, 1, 1)
AMEND_LOAD = dt.date(1999, 1, 2)
# Customers whose name starts like this are listed by the history job.
NAME_PATTERN = "Customer#00000004%"
# Sample size and seed of the simulated change.
SAMPLE_SIZE = 5
SAMPLE_SEED = "42"
# Orders per landed day and which customers get an amended version.
BATCH_CAP = 100
AMEND_EVERY = 97

# The dimension is condensed from satellite versions placed on the spine, so jobs that
# need only the dimension or the fact do not store the keys-by-days PIT.
DIM_MODELS = (CUSTOMER_SAT, "as_of_date", "dim_customer")
FACT_MODELS = ("hub_order", "link_customer_order", "sat_order_order_details", *DIM_MODELS, "fct_orders")
PIT_MODELS = ("hub_customer", CUSTOMER_SAT, "as_of_date", "pit_customer")
# The flagship writes every layer on its way: raw vault, PIT, dimension and fact.
FLAGSHIP_MODELS = (*FACT_MODELS, "hub_customer", "pit_customer")


# -- plumbing -------------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_store_root(spark, label))


def _warehouse(spark: SparkSession, folder: str, label: str, landing: Landing | None = None, **kw) -> Warehouse:
    return Warehouse(spark, landing or _landing(spark, folder), _store(spark, label), **kw)


def _built(spark: SparkSession, folder: str, models, label: str) -> Warehouse:
    wh = _warehouse(spark, folder, label)
    wh.full_refresh(models=models)
    return wh


def _model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _built(spark, folder, [name], name).read(name)


def _incremental(spark: SparkSession, folder: str, models, label: str) -> Warehouse:
    """Tables built from the loads up to the cut-off, then one incremental run over all loads."""
    full = _landing(spark, folder)
    wh = Warehouse(spark, full.up_to(CUT_OFF), _store(spark, label))
    wh.full_refresh(models=models)
    wh2 = Warehouse(spark, full, wh.store)
    wh2.incremental_run(models=models)
    return wh2


# -- stages -----------------------------------------------------------------------

def raw_orders(spark, folder):
    """Order deliveries denormalised with same-load lines, customer, nation and region."""
    return stg.raw_orders(_landing(spark, folder))


def raw_inventory(spark, folder):
    """Ordered part-supplier stock with supplier, part and geography, dated by the ordering line."""
    return stg.raw_inventory(_landing(spark, folder))


def raw_transactions(spark, folder):
    """One payment per order delivery."""
    return stg.raw_transactions(_landing(spark, folder))


def v_stg_orders(spark, folder):
    """Orders stage with derived columns, 15 hash keys and 5 hashdiffs."""
    return stg.v_stg_orders(_landing(spark, folder))


def v_stg_inventory(spark, folder):
    """Inventory stage with derived columns, 9 hash keys and 5 hashdiffs."""
    return stg.v_stg_inventory(_landing(spark, folder))


def v_stg_transactions(spark, folder):
    """Transactions stage with hash keys and the shifted load date."""
    return stg.v_stg_transactions(_landing(spark, folder))


# -- hashing -----------------------------------------------------------------------

def hash_key_single(spark, folder):
    """Order hash key of every landed order row."""
    o = _landing(spark, folder)["src_orders"]
    return o.select("o_orderkey", "load_date", hash_key("o_orderkey").alias("order_pk"))


def hash_key_composite(spark, folder):
    """Line hash key (order key, line number) of every landed line row."""
    li = _landing(spark, folder)["src_lineitem"]
    return li.select("l_orderkey", "l_linenumber", "load_date",
                     hash_key("l_orderkey", "l_linenumber").alias("lineitem_pk"))


def hashdiff_payload(spark, folder):
    """Customer change fingerprint of every landed customer row."""
    c = _landing(spark, folder)["src_customer"]
    cols = {
        "customer_accbal": "c_acctbal", "customer_address": "c_address", "customer_comment": "c_comment",
        "customer_key": "c_custkey", "customer_mktsegment": "c_mktsegment", "customer_name": "c_name",
        "customer_phone": "c_phone",
    }
    return c.select("c_custkey", "load_date", hashdiff(cols).alias("customer_hashdiff"))


def surrogate_key_text(spark, folder):
    """Surrogate key of (customer hash key, load date) for every landed customer row."""
    c = _landing(spark, folder)["src_customer"]
    pk = hash_key("c_custkey")
    return c.select("c_custkey", "load_date", pk.alias("customer_pk"),
                    surrogate_key(pk, F.col("load_date")).alias("customer_sk"))


# -- raw vault -----------------------------------------------------------------------

def hub_customer(spark, folder):
    return _model(spark, folder, "hub_customer")


def hub_order(spark, folder):
    return _model(spark, folder, "hub_order")


def hub_lineitem(spark, folder):
    return _model(spark, folder, "hub_lineitem")


def hub_part(spark, folder):
    return _model(spark, folder, "hub_part")


def hub_supplier(spark, folder):
    return _model(spark, folder, "hub_supplier")


def hub_nation(spark, folder):
    return _model(spark, folder, "hub_nation")


def hub_region(spark, folder):
    return _model(spark, folder, "hub_region")


def link_customer_order(spark, folder):
    return _model(spark, folder, "link_customer_order")


def link_customer_nation(spark, folder):
    return _model(spark, folder, "link_customer_nation")


def link_order_lineitem(spark, folder):
    return _model(spark, folder, "link_order_lineitem")


def link_inventory(spark, folder):
    return _model(spark, folder, "link_inventory")


def link_inventory_allocation(spark, folder):
    return _model(spark, folder, "link_inventory_allocation")


def link_nation_region(spark, folder):
    return _model(spark, folder, "link_nation_region")


def link_supplier_nation(spark, folder):
    return _model(spark, folder, "link_supplier_nation")


def sat_order_customer_details(spark, folder):
    return _model(spark, folder, "sat_order_customer_details")


def sat_order_cust_nation_details(spark, folder):
    return _model(spark, folder, "sat_order_cust_nation_details")


def sat_order_cust_region_details(spark, folder):
    return _model(spark, folder, "sat_order_cust_region_details")


def sat_order_order_details(spark, folder):
    return _model(spark, folder, "sat_order_order_details")


def sat_order_lineitem_details(spark, folder):
    return _model(spark, folder, "sat_order_lineitem_details")


def sat_inv_inventory_details(spark, folder):
    return _model(spark, folder, "sat_inv_inventory_details")


def sat_inv_part_details(spark, folder):
    return _model(spark, folder, "sat_inv_part_details")


def sat_inv_supplier_details(spark, folder):
    return _model(spark, folder, "sat_inv_supplier_details")


def sat_inv_supp_nation_details(spark, folder):
    return _model(spark, folder, "sat_inv_supp_nation_details")


def sat_inv_supp_region_details(spark, folder):
    return _model(spark, folder, "sat_inv_supp_region_details")


def t_link_transactions(spark, folder):
    return _model(spark, folder, "t_link_transactions")


# -- business vault and marts -------------------------------------------------------

def pit_customer(spark, folder):
    """Customer PIT over the daily spine."""
    wh = _built(spark, folder, PIT_MODELS, "pit_customer")
    return wh.read("pit_customer")


def dim_customer(spark, folder):
    """Type-2 customer dimension."""
    return _built(spark, folder, DIM_MODELS, "dim_customer").read("dim_customer")


def fct_orders(spark, folder):
    """Order fact with the current customer dimension key."""
    return _built(spark, folder, FACT_MODELS, "fct_orders").read("fct_orders")


def segment_revenue(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Order count and exact revenue per current market segment of the fact's dimension row."""
    seg = dim.select("customer_sk", F.upper(F.trim("customer_mktsegment")).alias("market_segment"))
    return (
        fct.select("customer_sk", "total_price")
        .join(seg, "customer_sk", "left")
        .groupBy("market_segment")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_price").cast("decimal(22,2)").alias("revenue"))
    )


def flagship_segment_revenue(spark, folder):
    """Order count and revenue by each customer's current market segment, through vault and marts."""
    wh = _built(spark, folder, FLAGSHIP_MODELS, "flagship")
    return segment_revenue(wh.read("fct_orders"), wh.read("dim_customer"))


def customer_attributes_asof(spark, folder):
    """Customer attributes resolved from PIT pointers; ghost days drop out."""
    wh = _built(spark, folder, PIT_MODELS, "asof_attrs")
    cols = ["customer_hashdiff", *CUSTOMER_ATTRS]
    return resolve(wh.read("pit_customer"), wh.read(CUSTOMER_SAT), "customer_pk",
                   f"{CUSTOMER_SAT}_ldts", cols)


def dim_customer_from_pit(spark, folder):
    """The customer dimension condensed from resolved PIT rows: the textbook route, to cross-check."""
    wh = _built(spark, folder, PIT_MODELS, "dim_from_pit")
    cols = ["customer_hashdiff", *CUSTOMER_ATTRS]
    changes = pit_changes(wh.read("pit_customer"))
    snaps = resolve(changes, wh.read(CUSTOMER_SAT), "customer_pk", f"{CUSTOMER_SAT}_ldts", cols)
    return scd2(snaps, "customer_pk", "as_of_date", "customer_hashdiff", list(CUSTOMER_ATTRS),
                updated_at=wh.updated_at())


def dim_customer_without_pit(spark, folder):
    """The customer dimension built from satellite versions placed on the spine, with no PIT."""
    wh = _built(spark, folder, (CUSTOMER_SAT,), "dim_no_pit")
    cols = ["customer_hashdiff", *CUSTOMER_ATTRS]
    snaps = versions_on_spine(wh.read(CUSTOMER_SAT), "customer_pk", DEFAULT_SPINE, cols)
    return scd2(snaps, "customer_pk", "as_of_date", "customer_hashdiff", list(CUSTOMER_ATTRS),
                updated_at=wh.updated_at())


def asof_customer_for_orders(spark, folder):
    """Each order delivery with the customer record in effect on its load date."""
    lnd = _landing(spark, folder)
    cust_cols = ["c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment"]
    customers = pick_per_key(lnd["src_customer"], ["c_custkey", "load_date"], cust_cols).withColumnRenamed(
        "c_custkey", "o_custkey")
    orders = lnd["src_orders"].select("o_orderkey", "o_custkey", "load_date")
    out = asof_join(orders, customers, ["o_custkey"], "load_date", "load_date", cust_cols,
                    matched_ts="customer_load_date")
    return out.select("o_orderkey", "o_custkey", "load_date", "customer_load_date", *cust_cols)


def customers_returning_to_prior_state(spark, folder):
    """Customers whose satellite returns to an earlier, non-adjacent version."""
    sat = _model(spark, folder, CUSTOMER_SAT)
    per_state = sat.groupBy("customer_pk", "customer_hashdiff").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_state.groupBy("customer_pk")
        .agg(F.sum("n").cast("long").alias("versions_count"), F.sum(F.col("n") - 1).cast("long").alias("returns_count"))
        .filter(F.col("returns_count") > 0)
    )


# -- incremental loads -----------------------------------------------------------------

def hub_customer_incremental(spark, folder):
    """Rows an incremental run appends to a customer hub stored at the cut-off."""
    return _incremental(spark, folder, ["hub_customer"], "hub_inc").store.read_last_batch("hub_customer")


def link_customer_order_incremental(spark, folder):
    """Rows an incremental run appends to a customer-order link stored at the cut-off."""
    wh = _incremental(spark, folder, ["link_customer_order"], "link_inc")
    return wh.store.read_last_batch("link_customer_order")


def sat_customer_incremental(spark, folder):
    """Rows an incremental run appends to a customer satellite stored at the cut-off."""
    return _incremental(spark, folder, [CUSTOMER_SAT], "sat_inc").store.read_last_batch(CUSTOMER_SAT)


def t_link_transactions_incremental(spark, folder):
    """Rows an incremental run appends to a transactional link stored at the cut-off."""
    wh = _incremental(spark, folder, ["t_link_transactions"], "tlink_inc")
    return wh.store.read_last_batch("t_link_transactions")


def pit_customer_incremental(spark, folder):
    """The stored PIT after an incremental run."""
    return _incremental(spark, folder, PIT_MODELS, "pit_inc").read("pit_customer")


def dim_customer_incremental(spark, folder):
    """The stored dimension after an incremental merge."""
    return _incremental(spark, folder, DIM_MODELS, "dim_inc").read("dim_customer")


def fct_orders_incremental(spark, folder):
    """The stored fact after an incremental merge."""
    return _incremental(spark, folder, FACT_MODELS, "fct_inc").read("fct_orders")


# -- whole-warehouse runs -----------------------------------------------------------------

def _table_counts(wh: Warehouse, names=ALL_MODELS) -> DataFrame:
    return union_all([wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names])


def vault_full_refresh(spark, folder):
    """Rebuild every table from the landing tables; report each table's row count."""
    wh = _warehouse(spark, folder, "full_refresh")
    wh.full_refresh()
    return _table_counts(wh)


def vault_incremental_run(spark, folder):
    """Build up to the cut-off, land the rest, run incrementally; report per-table row counts."""
    return _table_counts(_incremental(spark, folder, ALL_MODELS, "incremental_run"))


def vault_rerun_adds_nothing(spark, folder):
    """Run the incremental job again on unchanged input and report what it added or removed."""
    wh = _warehouse(spark, folder, "rerun")
    wh.full_refresh()
    before = {n: wh.read(n) for n in ALL_MODELS}
    Warehouse(spark, wh.landing, wh.store).incremental_run()
    after = {n: wh.read(n) for n in ALL_MODELS}
    rows_before = (F.col("rows_after") - F.col("rows_added") + F.col("rows_removed")).alias("rows_before")
    return corrections.differences(before, after, ALL_MODELS).select("table_name", rows_before, "rows_added", "rows_removed")


def vault_resume_after_stop(spark, folder):
    """Stop a full build after the raw vault, restart it, and compare with an uninterrupted build."""
    lnd = _landing(spark, folder)
    stopped = _warehouse(spark, folder, "resume", landing=lnd)
    stopped.full_refresh(stop_after_raw_vault=True)
    resumed = Warehouse(spark, lnd, stopped.store)
    resumed.full_refresh(resume=True)
    clean = _warehouse(spark, folder, "clean", landing=lnd)
    clean.full_refresh()
    found = corrections.differences(*({n: wh.read(n) for n in ALL_MODELS} for wh in (clean, resumed)), ALL_MODELS)
    same = (F.col("rows_added") == 0) & (F.col("rows_removed") == 0)
    return found.select("table_name", F.col("rows_after").alias("row_count"), same.alias("same_as_clean"))


def vault_incremental_resume(spark, folder):
    """Stop an incremental run after the raw vault; report what the next run, with nothing new landed, completes."""
    full = _landing(spark, folder)
    store = _store(spark, "incremental_resume")
    Warehouse(spark, full.up_to(CUT_OFF), store).full_refresh()
    Warehouse(spark, full, store).incremental_run(stop_after_raw_vault=True)
    before = {n: store.read(n) for n in ALL_MODELS}
    Warehouse(spark, full, store).incremental_run()
    after = {n: store.read(n) for n in ALL_MODELS}
    return corrections.differences(before, after, ALL_MODELS).select("table_name", "rows_added", "rows_removed")


def _with_stored_landing(spark, folder, label) -> Warehouse:
    """A full build over landing tables that are stored beside it and can be corrected."""
    store = _store(spark, label)
    wh = Warehouse(spark, corrections.stored_landing(store, _landing(spark, folder)), store)
    wh.full_refresh()
    return wh


def vault_replace_loads(spark, folder):
    """Withdraw a faulty month of deliveries from the warehouse and land it again; report what each step changes."""
    wh = _with_stored_landing(spark, folder, "replace_loads")
    ignore = ("updated_at", "type")
    states = [{n: wh.read(n) for n in ALL_MODELS}]
    removed = corrections.withdraw(wh, F.col("load_date").between(*map(F.lit, FAULTY_LOADS)))
    states.append({n: wh.read(n) for n in ALL_MODELS})
    corrections.deliver_late(wh, removed)
    states.append({n: wh.read(n) for n in ALL_MODELS})
    return union_all([
        corrections.differences(a, b, ALL_MODELS, ignore).select(
            F.lit(phase).alias("phase"), "table_name", "rows_removed", "rows_added", "rows_after")
        for phase, a, b in zip(("withdraw", "redeliver"), states, states[1:])])


def vault_erase_customers(spark, folder):
    """Erase the personal data of customers without recent orders; report what that changes in every table."""
    wh = _with_stored_landing(spark, folder, "erase_customers")
    recent = wh.landing["src_orders"].filter(F.col("o_orderdate") >= F.lit(RECENT_ORDERS_FROM))
    customers = wh.landing["src_customer"].select("c_custkey").distinct().join(
        recent.select(F.col("o_custkey").alias("c_custkey")), "c_custkey", "left_anti")
    names = ("src_customer", *ALL_MODELS)
    before = {n: wh.read(n) for n in names}
    corrections.erase_customers(wh, customers)
    after = {n: wh.read(n) for n in names}
    return corrections.differences(before, after, names, ("updated_at", "type"))


def pit_customer_new_days(spark, folder):
    """Rows that a PIT stored at the cut-off gains when later loads and snapshot days arrive."""
    full, store = _landing(spark, folder), _store(spark, "pit_new_days")
    until = DateSpine(DEFAULT_SPINE.start, CUT_OFF + dt.timedelta(days=1), DEFAULT_SPINE.step_days)
    Warehouse(spark, full.up_to(CUT_OFF), store, spine=until).full_refresh(models=PIT_MODELS)
    stored = store.version("pit_customer")
    Warehouse(spark, full, store).incremental_run(models=PIT_MODELS)
    return store.read_since("pit_customer", stored)


# -- checks -----------------------------------------------------------------------------

def dq_not_null(spark, folder):
    """Orders landed without a customer key."""
    return dq.not_null(_landing(spark, folder)["src_orders"], "o_custkey", ["o_orderkey", "load_date"])


def dq_unique(spark, folder):
    """Order keys held by more than one landed order row."""
    return dq.unique(_landing(spark, folder)["src_orders"], "o_orderkey")


def dq_unique_combination(spark, folder):
    """(order key, line number, load date) combinations landed more than once."""
    return dq.unique(_landing(spark, folder)["src_lineitem"], "l_orderkey", "l_linenumber", "load_date")


def dq_relationships(spark, folder):
    """Order customer keys that never landed as customers."""
    lnd = _landing(spark, folder)
    return dq.relationships(lnd["src_orders"], "o_custkey", lnd["src_customer"], "c_custkey",
                            keep=["o_orderkey", "o_custkey", "load_date"])


def dq_expression(spark, folder):
    """Lines shipped after their commit date."""
    li = _landing(spark, folder)["src_lineitem"]
    return dq.expression_is_true(li, F.col("l_commitdate") >= F.col("l_shipdate"),
                                 ["l_orderkey", "l_linenumber", "l_shipdate", "l_commitdate", "load_date"])


def dq_staging_to_hub(spark, folder):
    """Staged customers missing from the customer hub."""
    return checks.staging_to_hub(_built(spark, folder, ["hub_customer"], "dq_stage_hub"))


def dq_hub_has_satellite(spark, folder):
    """Customer hub keys without a customer satellite row."""
    return checks.hub_has_satellite(_built(spark, folder, ["hub_customer", CUSTOMER_SAT], "dq_hub_sat"))


def dq_pit_covers_hub(spark, folder):
    """Customer hub keys missing from the PIT."""
    return checks.pit_covers_hub(_built(spark, folder, PIT_MODELS, "dq_pit_hub"))


def dq_dim_covers_pit(spark, folder):
    """Customers with a real version in the PIT but no dimension row."""
    return checks.dim_covers_pit(_built(spark, folder, (*PIT_MODELS, "dim_customer"), "dq_dim_pit"))


def dq_link_hub_integrity(spark, folder):
    """Customer-order link rows whose customer or order is missing from its hub."""
    models = ["link_customer_order", "hub_customer", "hub_order"]
    return checks.link_hub_integrity(_built(spark, folder, models, "dq_link_hub"))


def dq_tlink_hub_integrity(spark, folder):
    """Payment events whose customer or order is missing from its hub."""
    models = ["t_link_transactions", "hub_customer", "hub_order"]
    return checks.tlink_hub_integrity(_built(spark, folder, models, "dq_tlink_hub"))


def dq_fact_has_customer(spark, folder):
    """Facts with a NULL customer dimension key."""
    return checks.fact_has_customer(_built(spark, folder, FACT_MODELS, "dq_fact_customer"))


def dq_fact_dim_integrity(spark, folder):
    """Facts whose customer key points at no dimension row, apart from the UNKNOWN member."""
    return checks.fact_dim_integrity(_built(spark, folder, FACT_MODELS, "dq_fact_dim"))


def dq_single_current(spark, folder):
    """Customers with more than one current dimension row."""
    return checks.single_current(_built(spark, folder, DIM_MODELS, "dq_single_current"))


def dq_no_current_version(spark, folder):
    """Customers whose dimension rows include no current version."""
    dim = _built(spark, folder, DIM_MODELS, "dq_no_current").read("dim_customer")
    return dq.single_current(dim, "customer_pk", report_zero=True).filter(F.col("current_count") == 0)


def dq_no_validity_gaps(spark, folder):
    """Dimension versions whose end is not the next version's start."""
    return checks.no_validity_gaps(_built(spark, folder, DIM_MODELS, "dq_gaps"))


def dq_count_consistency(spark, folder):
    """Distinct staged orders, order hub rows and fact rows must agree in number."""
    return checks.count_consistency(_built(spark, folder, FACT_MODELS, "dq_counts"))


def dq_revenue_match(spark, folder):
    """Fact revenue against all order-satellite versions, within a small tolerance."""
    return checks.revenue_match(_built(spark, folder, FACT_MODELS, "dq_revenue"))


def dq_suite_report(spark, folder):
    """Failure count of every declared and cross-layer check after a full build."""
    wh = _warehouse(spark, folder, "suite")
    wh.full_refresh()
    return checks.suite_report(wh)


# -- landing jobs ---------------------------------------------------------------------------

def land_source_files(spark, folder):
    """Read, validate, quarantine and store the eight landing tables; counts per table and load date."""
    return land.land_source_files(spark, folder, _store(spark, "landing"))


def land_snapshot(spark, folder):
    """The latest row of every part, landed again as one delivery on a new load date."""
    lnd = _landing(spark, folder)
    store = _store(spark, "snapshot")
    store.append("src_part", lnd["src_part"])
    snap = land.land_snapshot(lnd["src_part"], "p_partkey", SNAPSHOT_LOAD)
    store.append("src_part", snap)
    return store.read_last_batch("src_part")


def land_dated_batch(spark, folder):
    """One day's orders (capped by lowest key) and their lines, landed under a new load date."""
    lnd = _landing(spark, folder)
    store = _store(spark, "dated_batch")
    store.append("src_orders", lnd["src_orders"])
    store.append("src_lineitem", lnd["src_lineitem"])
    orders, lines = land.land_dated_batch(lnd["src_orders"], lnd["src_lineitem"], "o_orderkey", "l_orderkey",
                                          "l_linenumber", "o_orderdate", AUDIT_DAY, AMEND_LOAD, BATCH_CAP)
    store.append("src_orders", orders)
    store.append("src_lineitem", lines)
    o = store.read_last_batch("src_orders").select(
        F.lit("order").alias("row_kind"), F.col("o_orderkey").alias("orderkey"),
        F.lit(None).cast("int").alias("linenumber"), "load_date")
    li = store.read_last_batch("src_lineitem").select(
        F.lit("line").alias("row_kind"), F.col("l_orderkey").alias("orderkey"),
        F.col("l_linenumber").alias("linenumber"), "load_date")
    return o.unionByName(li)


def land_amended_version(spark, folder):
    """Amended versions of chosen customers appended under a new load date (idempotent)."""
    lnd = _landing(spark, folder)
    store = _store(spark, "amend")
    store.append("src_customer", lnd["src_customer"])
    for _ in range(2):
        current = store.read("src_customer")
        amended = land.land_amended_version(
            current, "c_custkey", F.col("c_custkey") % AMEND_EVERY == 0,
            {"c_address": F.concat(F.col("c_address"), F.lit(" - UPDATED")),
             "c_comment": F.lit(f"Modified on {AMEND_LOAD.isoformat()}")},
            AMEND_LOAD, already_landed=current)
        store.append("src_customer", amended)
    return store.read("src_customer").filter(F.col("load_date") == F.lit(AMEND_LOAD))


def sample_keys(spark, folder):
    """Five customer keys in a repeatable pseudo-random order."""
    return land.sample_keys(_landing(spark, folder)["src_customer"], "c_custkey", SAMPLE_SIZE, SAMPLE_SEED)


def audit_table_counts(spark, folder):
    """Row count of each landing table."""
    lnd = _landing(spark, folder)
    return land.row_counts({n: lnd[n] for n in LANDING_TABLES})


def audit_load_summary(spark, folder):
    """Customers, orders and lines landed on the audit day."""
    lnd = _landing(spark, folder)
    return land.row_counts({"Customers modified": lnd["src_customer"], "Orders loaded": lnd["src_orders"],
                            "Line items loaded": lnd["src_lineitem"]}, load_date=AUDIT_DAY, label="metric")


def changed_customers_in_load(spark, folder):
    """Customer rows landed on the audit day, numbered in key order."""
    c = _landing(spark, folder)["src_customer"].filter(F.col("load_date") == F.lit(AUDIT_DAY))
    rows = c.select("c_custkey", "c_name", "c_mktsegment", "c_acctbal")
    return row_positions(rows, ["c_custkey"]).select("row_pos", "c_custkey", "c_name", "c_mktsegment",
                                                     "c_acctbal")


def customer_history_by_name(spark, folder):
    """Every landed version of customers whose name matches the pattern, oldest first."""
    c = _landing(spark, folder)["src_customer"]
    return c.filter(F.col("c_name").like(NAME_PATTERN)).orderBy("load_date", "c_custkey")


def latest_customer_version(spark, folder):
    """Newest landed row of each customer."""
    return latest_per_key(_landing(spark, folder)["src_customer"], ["c_custkey"])


def delete_load(spark, folder):
    """The orders landing table with one load removed."""
    store = _store(spark, "delete")
    store.append("src_orders", _landing(spark, folder)["src_orders"])
    cond = F.col("load_date") == F.lit(AUDIT_DAY)
    store.delete_where("src_orders", cond)
    return store.delete_where("src_orders", cond)


def append_landing_batch(spark, folder):
    """Lines landed up to the cut-off, then the later batch appended."""
    li = _landing(spark, folder)["src_lineitem"]
    store = _store(spark, "append")
    store.append("src_lineitem", li.filter(F.col("load_date") <= F.lit(CUT_OFF)))
    return store.append("src_lineitem", li.filter(F.col("load_date") > F.lit(CUT_OFF)))


def merge_upsert_orders(spark, folder):
    """Current orders at the cut-off, upserted with the latest later deliveries."""
    o = _landing(spark, folder)["src_orders"]
    current = KeyedTable(spark, new_store_root(spark, "orders_current"), "o_orderkey")
    current.create(latest_per_key(o.filter(F.col("load_date") <= F.lit(CUT_OFF)), ["o_orderkey"]))
    return current.merge(latest_per_key(o.filter(F.col("load_date") > F.lit(CUT_OFF)), ["o_orderkey"]))


def _customer_summary(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(rows, ["c_custkey"]).select("c_custkey", "c_name", "c_acctbal")
    seen = rows.groupBy("c_custkey").agg(F.min("load_date").alias("first_seen"),
                                         F.max("load_date").alias("last_seen"))
    return latest.join(seen, "c_custkey")


def merge_update_columns(spark, folder):
    """Customer summary at the cut-off, merged with later deliveries updating only balance and last seen."""
    c = _landing(spark, folder)["src_customer"]
    summary = KeyedTable(spark, new_store_root(spark, "customer_summary"), "c_custkey")
    summary.create(_customer_summary(c.filter(F.col("load_date") <= F.lit(CUT_OFF))))
    return summary.merge(_customer_summary(c.filter(F.col("load_date") > F.lit(CUT_OFF))), ["c_acctbal", "last_seen"])

