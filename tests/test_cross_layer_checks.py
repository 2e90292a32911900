"""Every cross-layer check returns the planted bad row and nothing of the good ones."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from hashvault.functions.hashing import hash_key
from hashvault.operators.marts import UNKNOWN_MEMBER
from hashvault.plans import checks, stages
from hashvault.plans.warehouse import CUSTOMER_SAT

D1, D2, D3 = dt.date(1992, 1, 1), dt.date(1992, 2, 1), dt.date(1992, 3, 1)
FAR = dt.date(9999, 12, 31)
REAL, GHOST = dt.datetime(1992, 1, 1), dt.datetime(1900, 1, 1)
LINK = "customer_pk string, order_pk string"
DIM = "customer_sk string, customer_pk string, valid_from date, valid_to date, is_current boolean"
HUBS = {"hub_customer": ("customer_pk string, customerkey long", [("a", 1), ("b", 2)]),
        "hub_order": ("order_pk string", [("o",)])}
VERSIONS = [("s1", "a", D1, D2, False), ("s2", "a", D2, FAR, True)]

# check: tables, column that names the bad row, its value
PLANTED = {
    "hub_customers_have_satellite": ({CUSTOMER_SAT: ("customer_pk string", [("a",)])}, "customer_pk", "b"),
    "pit_covers_hub": ({"pit_customer": ("customer_pk string", [("a",)])}, "customer_pk", "b"),
    "dim_covers_pit": ({"pit_customer": (f"customer_pk string, {CUSTOMER_SAT}_ldts timestamp_ntz",
                                         [("a", REAL), ("b", REAL), ("c", GHOST)]), "dim_customer": (DIM, VERSIONS)},
                       "customer_pk", "b"),
    "link_keys_in_hubs": ({"link_customer_order": (f"order_customer_pk string, {LINK}", [("x", "a", "o"), ("y", "a", "?")])},
                          "order_customer_pk", "y"),
    "tlink_keys_in_hubs": ({"t_link_transactions": (f"transaction_pk string, {LINK}", [("x", "a", "o"), ("y", "?", "o")])},
                           "transaction_pk", "y"),
    "facts_have_customer_key": ({"fct_orders": ("order_sk string, order_pk string, customer_sk string",
                                                [("f", "o", "s1"), ("g", "o", None)])}, "order_sk", "g"),
    "fact_keys_in_dimension": ({"fct_orders": ("order_sk string, customer_sk string",
                                               [("f", "s1"), ("g", "?"), ("h", UNKNOWN_MEMBER)]),
                                "dim_customer": (DIM, VERSIONS)}, "order_sk", "g"),
    "single_current_version": ({"dim_customer": (DIM, [*VERSIONS, ("s3", "b", D1, D2, True), ("s4", "b", D2, FAR, True)])},
                               "customer_pk", "b"),
    "no_validity_gaps": ({"dim_customer": (DIM, [*VERSIONS, ("s3", "b", D1, D2, False), ("s4", "b", D3, FAR, True)])},
                         "customer_pk", "b"),
}


def warehouse(spark, tables):
    frames = {n: spark.createDataFrame(rows, schema) for n, (schema, rows) in {**HUBS, **tables}.items()}
    return SimpleNamespace(read=frames.__getitem__, landing=None)


@pytest.mark.parametrize("name", PLANTED)
def test_the_planted_row_is_found(spark, name):
    tables, column, bad = PLANTED[name]
    found = checks.CROSS_LAYER_CHECKS[name](warehouse(spark, tables)).collect()
    assert [r[column] for r in found] == [bad]


def test_staged_customers_and_counts(spark, monkeypatch):
    staged = spark.createDataFrame([(1, 10), (2, 11)], "customerkey long, orderkey long")
    monkeypatch.setattr(stages, "raw_orders", lambda landing: staged)
    keys = [r.k for r in staged.select(hash_key("customerkey").alias("k")).orderBy("customerkey").collect()]
    wh = warehouse(spark, {"hub_customer": ("customer_pk string", [(keys[0],)]), "fct_orders": ("order_sk string", [("f",)])})
    assert [r.customer_pk for r in checks.staging_to_hub(wh).collect()] == [keys[1]]
    assert checks.count_consistency(wh).count() == 1


def test_every_declared_check_is_listed():
    declared = checks.declared_checks()
    assert len(declared) == len(set(declared)) == 194 and len(checks.CROSS_LAYER_CHECKS) == 12
