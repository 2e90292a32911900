"""Business questions answered from the landing tables and the vault.

Each function takes ``(spark, folder)`` like the jobs in :mod:`hashvault.plans.queries`.  The work on rows is in
functions of DataFrames, so that it can run on any tables of the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_key
from hashvault.operators import quality as dq
from hashvault.operators.common import latest_per_key, pick_per_key, union_all
from hashvault.plans import queries as q
from hashvault.plans.stages import raw_orders
from hashvault.plans.warehouse import CUSTOMER_ATTRS
from hashvault.sources.landing import Landing

FIRST_MONTH, LAST_MONTH = dt.date(1992, 1, 1), dt.date(1998, 12, 1)
MONTHS = (LAST_MONTH.year - FIRST_MONTH.year) * 12 + LAST_MONTH.month


# -- months ------------------------------------------------------------------------

def _month(day: str) -> Column:
    """Number of the first reported month end on or after a day; MONTHS if there is none, null without a day."""
    number = (F.year(day) - FIRST_MONTH.year) * 12 + F.month(day) - 1
    return F.when(F.col(day).isNotNull(), F.least(F.greatest(number, F.lit(0)), F.lit(MONTHS)))


def _month_end(number: str) -> Column:
    return F.last_day(F.add_months(F.lit(FIRST_MONTH), F.col(number)))


def _all_months(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(MONTHS).select(F.col("id").cast("int").alias("month"))


def _versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's versions with the months in which they are the latest known one: from ``month`` up to ``until``."""
    one = pick_per_key(df, [*keys, "load_date"], [])
    following = F.lead("load_date").over(Window.partitionBy(*keys).orderBy("load_date"))
    return one.withColumn("next_load", following).withColumns(
        {"month": _month("load_date"), "until": F.coalesce(_month("next_load"), F.lit(MONTHS))}).filter("month < until")


# -- stock ---------------------------------------------------------------------------

def stock_cover(partsupp: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Open order lines and the stock that they lack at every month end.

    Nothing is copied per month.  A line version adds its quantity in the month it becomes known and takes it off in
    the month it ships or is replaced.  A running sum over the at most 84 months of a part and supplier gives demand
    and stock; only their changes go into the running sum over all months.
    """
    lines = _versions(lineitem, ["l_orderkey", "l_linenumber"]).withColumn(
        "until", F.least("until", _month("l_shipdate"))).filter("month < until")
    pair = [F.col("l_partkey").alias("part"), F.col("l_suppkey").alias("supplier")]
    none = F.lit(0).cast("long")
    moves = [lines.select(*pair, F.col(at).cast("int").alias("month"), F.lit(sign).cast("long").alias("lines"),
                          (F.col("l_quantity") * sign).cast("decimal(22,2)").alias("quantity"), none.alias("stock"))
             for at, sign in (("month", 1), ("until", -1))]
    keys = ["ps_partkey", "ps_suppkey"]
    stock = _versions(partsupp, keys)
    before = F.coalesce(F.lag("ps_availqty").over(Window.partitionBy(*keys).orderBy("month")), F.lit(0))
    moves.append(stock.select(F.col(keys[0]).alias("part"), F.col(keys[1]).alias("supplier"), "month", none.alias("lines"),
                              F.lit(0).cast("decimal(22,2)").alias("quantity"),
                              (F.col("ps_availqty") - before).cast("long").alias("stock")))
    names = ["lines", "quantity", "stock"]
    changes = union_all(moves).groupBy("part", "supplier", "month").agg(*(F.sum(c).alias(c) for c in names))
    so_far = Window.partitionBy("part", "supplier").orderBy("month")
    state = changes.select("part", "supplier", "month", *(F.sum(c).over(so_far).alias(c) for c in names))
    short = F.greatest(F.col("quantity") - F.col("stock"), F.lit(0)).cast("decimal(22,2)")
    short = F.when(F.col("lines") > 0, short).otherwise(F.lit(0).cast("decimal(22,2)"))
    measures = {"open_lines": F.col("lines"), "open_quantity": F.col("quantity"),
                "pairs_in_demand": (F.col("lines") > 0).cast("long"), "pairs_short": (short > 0).cast("long"),
                "short_quantity": short}
    state = state.select("part", "supplier", "month", *(x.alias(c) for c, x in measures.items()))
    step = [(F.col(c) - F.coalesce(F.lag(c).over(so_far), F.lit(0))).alias(c) for c in measures]
    steps = state.select("month", *step).groupBy("month").agg(*(F.sum(c).alias(c) for c in measures))
    kinds = dict.fromkeys(measures, "bigint") | {"open_quantity": "decimal(22,2)", "short_quantity": "decimal(22,2)"}
    months = Window.orderBy("month")  # one row a month
    return _all_months(lineitem).join(steps, "month", "left").select(
        _month_end("month").alias("month_end"),
        *(F.coalesce(F.sum(c).over(months), F.lit(0)).cast(kinds[c]).alias(c) for c in measures))


def month_end_stock_cover(spark, folder):
    """Ordered quantities still to be shipped against the stock known, at every month end."""
    lnd = Landing(spark, folder)
    return stock_cover(lnd["src_partsupp"], lnd["src_lineitem"])


# -- payments ---------------------------------------------------------------------------

def reconcile(payments: DataFrame, order_sat: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to the price of their latest version, or that one side lacks."""
    paid = payments.groupBy("order_pk").agg(F.sum("amount").cast("decimal(22,2)").alias("paid"))
    billed = latest_per_key(order_sat.select("order_pk", "load_date", F.col("totalprice").alias("billed")), ["order_pk"])
    finding = F.when(F.col("_billed").isNull(), "no order").when(F.col("_paid").isNull(), "no payment").otherwise(
        "amount differs")
    both = paid.withColumn("_paid", F.lit(1)).join(billed.withColumn("_billed", F.lit(1)), "order_pk", "full")
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))
    return both.filter(F.col("_billed").isNull() | F.col("_paid").isNull() | ~F.col("paid").eqNullSafe(F.col("billed"))).select(
        "order_pk", finding.alias("finding"), "paid", "billed", difference.cast("decimal(23,2)").alias("difference"))


def payment_reconciliation(spark, folder):
    """Orders whose payments don't match their current price, without a payment, or unknown to the vault."""
    wh = q._built(spark, folder, ["t_link_transactions", "sat_order_order_details"], "payment_reconciliation")
    return reconcile(wh.read("t_link_transactions"), wh.read("sat_order_order_details"))


def dq_payment_link_checks(spark, folder):
    """Failures of each check declared for the payment link."""
    wh = q._built(spark, folder, ["t_link_transactions", "hub_customer", "hub_order"], "payment_link_checks")
    rows = wh.read("t_link_transactions")
    failed = [("transaction_pk", "unique", dq.unique(rows, "transaction_pk"))]
    failed += [(c, "not_null", dq.not_null(rows, c)) for c in (
        "transaction_pk", "customer_pk", "order_pk", "load_date", "effective_from", "record_source")]
    failed += [(c, "relationships", dq.relationships(rows, c, wh.read(hub), c)) for c, hub in (
        ("customer_pk", "hub_customer"), ("order_pk", "hub_order"))]
    return union_all([df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(c).alias("column_name"), F.lit(check).alias("check_name"), "failures") for c, check, df in failed])


# -- facts and dimension ------------------------------------------------------------------

def order_lines(facts: DataFrame, line_sat: DataFrame, staged: DataFrame) -> DataFrame:
    """Each order line's current state once for each fact row of its order.

    ``staged`` holds orderkey, linenumber, partkey, supplierkey and load_date of the order deliveries.
    """
    keys = ["orderkey", "linenumber"]
    staged = pick_per_key(staged.filter("orderkey is not null").distinct(), keys, [("load_date", True)])
    lines = staged.select(hash_key(*keys).alias("lineitem_pk"), hash_key("orderkey").alias("order_pk"),
                          hash_key("partkey").alias("part_pk"), hash_key("supplierkey").alias("supplier_pk"))
    state = pick_per_key(line_sat.select(
        "lineitem_pk", F.col("shipdate").alias("ship_date"), F.col("returnflag").alias("return_flag"), "quantity",
        F.col("extendedprice").alias("extended_price"), "discount", "tax", "load_date"), ["lineitem_pk"],
        [("load_date", True)])
    net = (F.col("extended_price") * (1 - F.col("discount"))).cast("decimal(26,4)")
    heads = facts.select("order_sk", "order_pk", "customer_sk", "customer_pk", "order_date")
    return lines.join(state, "lineitem_pk").join(heads, "order_pk").select(
        "order_sk", "lineitem_pk", "customer_sk", "customer_pk", "part_pk", "supplier_pk", "order_date", "ship_date",
        "return_flag", "quantity", "extended_price", "discount", "tax", net.alias("net_amount"), "load_date")


def fct_order_lines(spark, folder):
    """Order-line fact, stored beside the order fact."""
    wh = q._built(spark, folder, (*q.FACT_MODELS, "sat_order_lineitem_details"), "order_lines")
    staged = raw_orders(wh.landing).select("orderkey", "linenumber", "partkey", "supplierkey", "load_date")
    return wh.store.overwrite("fct_order_lines", order_lines(
        wh.read("fct_orders"), wh.read("sat_order_lineitem_details"), staged))


def segment_revenue(facts: DataFrame, dim: DataFrame, hub_order: DataFrame) -> DataFrame:
    """Orders and revenue by the segment of the customer when the order first landed, and by the present one."""
    segment = F.upper(F.trim("customer_mktsegment"))
    now = dim.select("customer_sk", segment.alias("segment_now"))
    then = dim.select(F.col("customer_pk").alias("pk"), "valid_from", "valid_to", segment.alias("segment_at_order"))
    landed = hub_order.select("order_pk", F.col("load_date").alias("landed"))
    # A customer's orders of one day share their segments, so a key account is added up before the joins.
    rows = facts.select("order_pk", "customer_pk", "customer_sk", "total_price").join(landed, "order_pk", "left").groupBy(
        "customer_pk", "customer_sk", "landed").agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("price"))
    rows = rows.join(now, "customer_sk", "left").join(then, F.expr(
        "customer_pk = pk and valid_from <= landed and cast(landed as timestamp_ntz) < valid_to"), "left")
    return rows.groupBy("segment_at_order", "segment_now").agg(
        F.sum("n").alias("order_count"), F.sum("price").cast("decimal(22,2)").alias("revenue"))


def segment_migration_revenue(spark, folder):
    """Revenue by the market segment customers ordered in against the one they are in now."""
    wh = q._built(spark, folder, q.FACT_MODELS, "segment_migration")
    return segment_revenue(wh.read("fct_orders"), wh.read("dim_customer"), wh.read("hub_order"))


LANDED_ATTRS = dict(zip(CUSTOMER_ATTRS, ("c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment")))


def dimension_drift(customers: DataFrame, dim: DataFrame, hub: DataFrame) -> DataFrame:
    """Customers whose current dimension row and newest landed record differ, or that have only one of them."""
    newest = latest_per_key(customers, ["c_custkey"]).select(
        hash_key("c_custkey").alias("customer_pk"), F.col("c_custkey").alias("landed_key"),
        F.col("load_date").alias("landed_on"), *(F.col(c).alias(f"new_{a}") for a, c in LANDED_ATTRS.items()))
    current = dim.filter("is_current").join(hub.select("customer_pk", "customerkey"), "customer_pk", "left")

    def shown(name: str) -> Column:
        if name.endswith("accbal"):
            return F.col(name)
        return F.nullif(F.upper(F.trim(name)), F.lit(""))

    differs = [F.when(~shown(a).eqNullSafe(shown(f"new_{a}")), a) for a in CUSTOMER_ATTRS]
    rows = newest.join(current, "customer_pk", "full").withColumn("changed", F.concat_ws(",", *differs))
    finding = F.when(F.col("valid_from").isNull(), "no dimension row").when(
        F.col("landed_on").isNull(), "never landed").when(F.col("changed") != "", "outdated")
    return rows.withColumn("finding", finding).filter("finding is not null").select(
        "customer_pk", F.coalesce("landed_key", "customerkey").alias("customerkey"), "finding",
        F.when(F.col("finding") == "outdated", F.col("changed")).alias("changed"), "landed_on", "valid_from")


def customer_dimension_drift(spark, folder):
    """Customers whose dimension row is behind their newest landed record."""
    wh = q._built(spark, folder, (*q.DIM_MODELS, "hub_customer"), "dimension_drift")
    return dimension_drift(wh.landing["src_customer"], wh.read("dim_customer"), wh.read("hub_customer"))


# -- revenue ---------------------------------------------------------------------------

def reported_revenue(order_sat: DataFrame) -> DataFrame:
    """Revenue of each order month as it was known at every later month end.

    An order version adds its price when it becomes known and takes it off when the next one does, so the sums per
    order month need a running total of at most 84 rows each.
    """
    sat = order_sat.select("order_pk", "load_date", "totalprice", F.trunc("orderdate", "month").alias("order_month"))
    following = F.lead("load_date").over(Window.partitionBy("order_pk").orderBy("load_date"))
    sat = sat.withColumn("next_load", following)
    moves = union_all([sat.filter(f"{day} is not null").select(
        "order_month", _month(day).alias("month"), F.lit(sign).alias("orders"), (F.col("totalprice") * sign).alias("price"))
        for day, sign in (("load_date", 1), ("next_load", -1))])
    steps = moves.groupBy("order_month", "month").agg(
        F.sum("orders").alias("orders"), F.sum("price").cast("decimal(22,2)").alias("price"))
    grid = steps.select("order_month").distinct().filter(F.col("order_month") <= F.lit(LAST_MONTH)).select(
        "order_month", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("month"))
    so_far = Window.partitionBy("order_month").orderBy("month")
    known = grid.join(steps, ["order_month", "month"], "left").select(
        "order_month", "month", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("price").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    known = known.filter(F.col("month") >= _month("order_month"))
    change = F.col("revenue") - F.coalesce(F.lag("revenue").over(so_far), F.lit(0))
    return known.select("order_month", _month_end("month").alias("known_at"), "order_count", "revenue",
                        change.cast("decimal(23,2)").alias("change"))


def revenue_as_reported(spark, folder):
    """Monthly order revenue as known at each later month end."""
    return reported_revenue(q._model(spark, folder, "sat_order_order_details"))


def supplier_margin(lineitem: DataFrame, orders: DataFrame, partsupp: DataFrame, supplier: DataFrame,
                    nation: DataFrame) -> DataFrame:
    """Revenue, cost and margin by supplier nation and order year, at the supply cost in force on the order date."""
    lines = latest_per_key(lineitem, ["l_orderkey", "l_linenumber"]).select(
        "l_orderkey", F.col("l_partkey").alias("part"), F.col("l_suppkey").alias("supplier"), "l_quantity",
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net"))
    dated = latest_per_key(orders, ["o_orderkey"]).select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").alias("day"))
    # Lines of a pair on one day share their unit cost, so they are added up before they meet the costs.
    sums = lines.join(dated, "l_orderkey", "left").groupBy("part", "supplier", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net").alias("revenue"), F.sum("l_quantity").alias("quantity"))
    costs = pick_per_key(partsupp, ["ps_partkey", "ps_suppkey", "load_date"], [])
    pair = Window.partitionBy("part", "supplier").orderBy("from")
    costs = costs.select(F.col("ps_partkey").alias("part"), F.col("ps_suppkey").alias("supplier"),
                         F.col("load_date").alias("from"), F.col("ps_supplycost").alias("cost"))
    first = F.row_number().over(pair) == 1
    costs = costs.select("part", "supplier", F.when(~first, F.col("from")).alias("from"), F.lead("from").over(pair).alias("to"), "cost")
    in_force = F.expr("s.day is not null and (c.from is null or c.from <= s.day) and (c.to is null or s.day < c.to)")
    same = (F.col("s.part") == F.col("c.part")) & (F.col("s.supplier") == F.col("c.supplier"))
    rows = sums.alias("s").join(costs.alias("c"), same & in_force, "left").select("s.*", "c.cost")
    nations = latest_per_key(nation, ["n_nationkey"]).select(F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("nation_name"))
    where = latest_per_key(supplier, ["s_suppkey"]).join(nations, "s_nationkey", "left").select(
        F.col("s_suppkey").alias("supplier"), "nation_name")
    uncosted = F.when(F.col("cost").isNull(), F.col("n")).otherwise(0)
    out = rows.join(where, "supplier", "left").groupBy("nation_name", F.year("day").alias("order_year")).agg(
        F.sum("n").alias("line_count"), F.sum(uncosted).alias("uncosted_lines"),
        F.sum("revenue").cast("decimal(36,4)").alias("revenue"),
        F.sum(F.coalesce(F.col("quantity").cast("decimal(24,2)") * F.col("cost"), F.lit(0))).cast("decimal(36,4)").alias("cost"))
    return out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(37,4)"))


def margin_by_supplier_nation(spark, folder):
    """Gross margin by supplier nation and order year."""
    lnd = Landing(spark, folder)
    return supplier_margin(*(lnd[f"src_{t}"] for t in ("lineitem", "orders", "partsupp", "supplier", "nation")))


def scorecard(supplier: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Late lines of each supplier, and the orders of several suppliers that only this one delivered late to."""
    lines = latest_per_key(lineitem, ["l_orderkey", "l_linenumber"])
    days = F.greatest(F.coalesce(F.datediff("l_receiptdate", "l_commitdate"), F.lit(0)), F.lit(0))
    parts = lines.withColumn("days", days).groupBy("l_orderkey", "l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("days") > 0).alias("late"), F.sum("days").alias("days"))
    order = Window.partitionBy("l_orderkey")
    parts = parts.withColumns({"suppliers": F.count(F.lit(1)).over(order), "late_ones": F.count_if(F.col("late") > 0).over(order)})
    sums = parts.groupBy(F.col("l_suppkey").alias("supplierkey")).agg(
        F.sum("lines").alias("line_count"), F.sum("late").alias("late_lines"), F.sum("days").alias("late_days"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if((F.col("suppliers") > 1) & (F.col("late") > 0) & (F.col("late_ones") == 1)).alias("orders_held_up"))
    names = latest_per_key(supplier, ["s_suppkey"]).select(F.col("s_suppkey").alias("supplierkey"), F.col("s_name").alias("supplier_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in sums.columns[1:]]
    return names.join(sums, "supplierkey", "full").select("supplierkey", "supplier_name", *counts)


def supplier_scorecard(spark, folder):
    """Suppliers by late deliveries and by the orders that they alone held up."""
    lnd = Landing(spark, folder)
    return scorecard(lnd["src_supplier"], lnd["src_lineitem"])
