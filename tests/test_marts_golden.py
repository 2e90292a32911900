"""The four literal dimension and fact cases, with rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hashvault.operators.marts import OPEN_END, fact, scd2
from hashvault.operators.temporal import resolve

D = dt.date
ATTRS = ["customer_name"]


def _dimension(spark, pit_rows, sat_rows):
    pit = spark.createDataFrame(
        [(k, d, dt.datetime.combine(p, dt.time())) for k, d, p in pit_rows],
        "customer_pk string, as_of_date date, sat_order_customer_details_ldts timestamp_ntz")
    sat = spark.createDataFrame([(k, d, h, None) for k, d, h in sat_rows],
                                "customer_pk string, load_date date, customer_hashdiff string, customer_name string")
    snaps = resolve(pit, sat, "customer_pk", "sat_order_customer_details_ldts", ["customer_hashdiff", *ATTRS])
    dim = scd2(snaps, "customer_pk", "as_of_date", "customer_hashdiff", ATTRS)
    return sorted((r.customer_pk, r.valid_from, r.valid_to, r.is_current) for r in dim.collect())


def test_change_closes_a_version(spark):
    got = _dimension(
        spark,
        [("a1", D(1992, 1, 8), D(1992, 1, 8)), ("a1", D(1992, 1, 9), D(1992, 1, 9)), ("a2", D(1992, 1, 8), D(1992, 1, 8))],
        [("a1", D(1992, 1, 8), "01"), ("a1", D(1992, 1, 9), "02"), ("a2", D(1992, 1, 8), "03")],
    )
    assert got == [
        ("a1", D(1992, 1, 8), dt.datetime(1992, 1, 9), False),
        ("a1", D(1992, 1, 9), OPEN_END, True),
        ("a2", D(1992, 1, 8), OPEN_END, True),
    ]


def test_unchanged_hashdiff_keeps_one_version(spark):
    got = _dimension(
        spark,
        [("a1", D(1992, 1, 8), D(1992, 1, 8)), ("a1", D(1992, 1, 9), D(1992, 1, 8)), ("a1", D(1992, 1, 10), D(1992, 1, 8))],
        [("a1", D(1992, 1, 8), "01")],
    )
    assert got == [("a1", D(1992, 1, 8), OPEN_END, True)]


def _fact(spark, sat_rows, link_rows, dim_rows):
    sat = spark.createDataFrame(
        [(k, p, d, None, None, None, None, None, None) for k, p, d in sat_rows],
        "order_pk string, totalprice decimal(12,2), load_date date, orderdate date, orderstatus string, "
        "orderpriority string, clerk string, shippriority int, order_comment string")
    link = spark.createDataFrame(link_rows, "customer_pk string, order_pk string")
    dim = spark.createDataFrame(dim_rows, "customer_sk string, customer_pk string, is_current boolean")
    out = fact(sat, link, dim, "order_pk", "customer_pk", "customer_sk", {"total_price": "totalprice"}, "order_sk")
    return [(r.order_pk, r.customer_sk, r.customer_pk, r.total_price) for r in out.collect()]


def test_fact_finds_the_current_customer(spark):
    got = _fact(spark, [("b1", Decimal("100.00"), D(1992, 1, 8))], [("a1", "b1")], [("aa", "a1", True)])
    assert got == [("b1", "aa", "a1", Decimal("100.00"))]


def test_fact_without_dimension_row_is_unknown(spark):
    got = _fact(spark, [("b1", Decimal("200.00"), D(1992, 1, 8))], [("a1", "b1")], [("aa", "a2", True)])
    assert got == [("b1", "UNKNOWN", "a1", Decimal("200.00"))]
