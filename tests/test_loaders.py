"""Hubs, links, satellites and stages on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from hashvault.operators.vault import Source, hub, link, satellite, transactional_link
from hashvault.plans import checks
from hashvault.plans.stages import v_stg_inventory, v_stg_orders
from hashvault.plans.warehouse import ALL_MODELS, Warehouse
from hashvault.sources.landing import LANDING_SCHEMAS, Landing
from hashvault.sources.tables import TableStore, new_store_root, view


def day(n):
    return dt.date(2020, 1, n)


def md5(*parts):
    return hashlib.md5("||".join(parts).encode()).hexdigest()


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_hub_takes_the_first_sighting_and_the_first_source(spark):
    schema = "pk string, id int, load_date date"
    a = spark.createDataFrame([("x", 1, day(3)), ("x", 1, day(2)), ("x", 1, day(2)), ("y", 2, day(5)), (None, None, day(1)),
                               ("z", None, day(1))], schema)
    b = spark.createDataFrame([("x", 1, day(2)), ("y", 2, day(4)), ("w", 4, day(9))], schema)
    sources = [Source(a, "A"), Source(b, "B")]
    want = [("w", day(9), "B"), ("x", day(2), "A"), ("y", day(4), "B")]
    got = hub(sources, "pk", "id")
    assert rows(got, "pk", "load_date", "record_source") == want
    stored = got.filter("pk != 'y'")
    assert rows(hub(sources, "pk", "id", existing=stored), "pk") == [("y",)]


def test_link_drops_missing_hub_keys(spark):
    df = spark.createDataFrame([("l", "a", "b", day(2)), ("l", "a", "b", day(1)), ("m", "a", None, day(1)), (None, "a", "b", day(1))],
                               "pk string, one string, two string, load_date date")
    got = link(Source(df, "S"), "pk", ["one", "two"])
    assert rows(got, "pk", "one", "two", "load_date") == [("l", "a", "b", day(1))]
    assert link(Source(df, "S"), "pk", ["one", "two"], existing=got).isEmpty()


def test_satellite_keeps_every_return_to_an_earlier_state(spark):
    # Key 1 changes A, A, B, A.  On one day it has two rows, of which the lower hashdiff counts.
    seen = [("1", "A", 1), ("1", "A", 2), ("1", "B", 3), ("1", "C", 3), ("1", "A", 4), ("2", "A", 2), (None, "A", 1)]
    df = spark.createDataFrame([(k, h, f"value {h}", day(n), day(n), "S") for k, h, n in seen * 2],
                               "pk string, hd string, v string, effective_from date, load_date date, record_source string")
    want = [("1", "A", day(1)), ("1", "A", day(4)), ("1", "B", day(3)), ("2", "A", day(2))]
    for deal_by_key in (False, True):
        got = satellite(df, "pk", "hd", ["v"], deal_by_key=deal_by_key)
        assert rows(got, "pk", "hd", "load_date") == want
        stored = got.filter(F.col("load_date") <= F.lit(day(2)))
        more = satellite(df, "pk", "hd", ["v"], existing=stored, deal_by_key=deal_by_key)
        assert rows(more, "pk", "hd", "load_date") == want[1:3]


def test_satellite_dealt_by_key_has_one_shuffle(spark):
    df = spark.range(10).selectExpr("string(id) pk", "'h' hd", "date'2020-01-01' effective_from", "date'2020-01-01' load_date",
                                    "'S' record_source")
    plan = satellite(df, "pk", "hd", [], deal_by_key=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_transactional_link_keeps_one_event_per_key(spark):
    df = spark.createDataFrame([("t", "c", "o", 5, day(2)), ("t", "c", "o", 4, day(2)), ("t", "c", "o", 9, day(3)), ("u", None, "o", 1, day(1))],
                               "pk string, c string, o string, amount int, load_date date").withColumns(
        {"effective_from": F.col("load_date"), "record_source": F.lit("S")})
    got = transactional_link(df, "pk", ["c", "o"], ["amount"], tie_break=["amount"])
    assert rows(got, "pk", "amount", "load_date") == [("t", 4, day(2))]


def landing(spark):
    """Two orders, one of them without lines, with made-up names."""
    d, money = day(1), Decimal("10.50")
    data = {
        "src_region": [(1, "ASIA", "r", d)],
        "src_nation": [(5, "JAPAN", 1, "n", d)],
        "src_customer": [(1, " ann ", None, 5, "1", money, "AUTO", "c", d)],
        "src_supplier": [(8, "s", "a", 5, "2", money, None, d)],
        "src_part": [(7, "p", "m", "b", "t", 3, "box", money, None, d)],
        "src_partsupp": [(7, 8, 4, money, None, d), (7, 9, 4, money, None, d)],
        "src_orders": [(100, 1, "O", money, d, "HIGH", None, 0, None, d), (101, 1, "O", money, d, "LOW", None, 0, None, day(2))],
        "src_lineitem": [(100, 7, 8, 1, money, money, Decimal(0), Decimal(0), "N", "O", d, None, d, "x", "AIR", None, d)],
    }
    return Landing(spark, "", frames={n: spark.createDataFrame(data[n], s) for n, s in LANDING_SCHEMAS.items()})


def test_orders_stage(spark):
    got = {r._okey: r for r in v_stg_orders(landing(spark)).withColumn("_okey", F.coalesce("orderkey", F.lit(-1))).collect()}
    r = got[100]
    assert len(got) == 2 and r.customer_nation_name == "JAPAN" and r.customer_region_name == "ASIA"
    assert (r.customer_pk, r.order_customer_pk, r.lineitem_pk) == (md5("1"), md5("1", "100"), md5("100", "1"))
    assert (r.nation_region_pk, r.inventory_allocation_pk) == (md5("5", "1"), md5("1", "7", "8"))
    assert r.customer_hashdiff == md5("10.50", "^^", "C", "1", "AUTO", "ANN", "1")
    assert r.effective_from == r.orderdate and r.record_source
    assert got[-1].order_pk is None and got[-1].customer_nation_name is None  # no line and no customer of that day


def test_inventory_stage(spark):
    r, = v_stg_inventory(landing(spark)).collect()  # the pair (7, 9) was never ordered
    assert (r.inventory_pk, r.supplier_pk, r.nation_pk) == (md5("7", "8"), md5("8"), md5("5"))
    assert r.inventory_hashdiff == md5("4", "^^", "7", "8", "10.50")
    assert r.effective_from == r.load_date == day(1)


def test_view_and_report_of_all_checks(spark):
    wh = Warehouse(spark, landing(spark), TableStore(spark, new_store_root(spark, "checked")))
    wh.full_refresh()
    assert all(wh.read(n) is not None for n in ALL_MODELS)
    view(wh.read("hub_order"), "order_keys")
    assert [r[0] for r in spark.sql("SELECT orderkey FROM order_keys").collect()] == [100]
    sat = wh.read("hub_customer")
    wh.store.append("hub_customer", sat.withColumn("customerkey", F.lit(None)))  # a repeated key without its business key
    failed = {(r.check_name, r.failures) for r in checks.suite_report(wh).collect() if r.failures}
    assert ("unique__hub_customer__customer_pk", 1) in failed
    assert ("not_null__hub_customer__customerkey", 1) in failed
    assert not [c for c, _ in failed if "sat_order" in c or "link_customer_order" in c]
