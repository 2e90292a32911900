"""Spine, PIT, as-of join and row positions against brute force on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hashvault.functions.hashing import GHOST_KEY
from hashvault.operators.common import row_positions
from hashvault.operators.marts import scd2, versions_on_spine
from hashvault.operators.temporal import (
    GHOST_LDTS, DateSpine, asof_join, pit, pit_changes, pit_incremental, pit_runs, resolve, run_days, without_keys,
)

D = dt.date


def test_spine_is_end_exclusive_and_empty_when_reversed(spark):
    assert [r[0] for r in DateSpine("2020-01-01", "2020-01-04").to_df(spark).collect()] == [
        D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3)]
    assert DateSpine("2020-01-05", "2020-01-01").to_df(spark).count() == 0
    assert [r[0] for r in DateSpine("2020-01-01", "2020-01-08", 3).to_df(spark).collect()] == [
        D(2020, 1, 1), D(2020, 1, 4), D(2020, 1, 7)]


def _brute_pit(keys, versions, days):
    out = set()
    for k in keys:
        for d in days:
            past = [v for kk, v in versions if kk == k and v <= d]
            if past:
                out.add((k, d, k, dt.datetime.combine(max(past), dt.time())))
            else:
                out.add((k, d, GHOST_KEY, GHOST_LDTS))
    return out


def test_pit_matches_brute_force(spark):
    spine = DateSpine("2020-01-01", "2020-03-01", 4)
    days = [spine.start + dt.timedelta(days=4 * i) for i in range(spine.size)]
    keys = ["k1", "k2", "k3", "k4"]
    # k1: versions before, inside and after the spine; two on one spine step; k3 has none.
    versions = [("k1", D(2019, 12, 1)), ("k1", D(2020, 1, 2)), ("k1", D(2020, 1, 3)), ("k1", D(2020, 5, 1)),
                ("k2", D(2020, 2, 29)), ("k4", D(2020, 1, 1))]
    hub = spark.createDataFrame([(k,) for k in keys], "customer_pk string")
    sat = spark.createDataFrame(versions, "customer_pk string, load_date date")
    got = {tuple(r) for r in pit(hub, "customer_pk", spine, {"s": sat}).collect()}
    assert got == _brute_pit(keys, versions, days)


def test_dimension_routes_agree(spark):
    spine = DateSpine("2020-01-01", "2020-02-01", 2)
    rows = [("k1", D(2020, 1, 1), "A"), ("k1", D(2020, 1, 2), "B"), ("k1", D(2020, 1, 5), "A"),
            ("k1", D(2020, 1, 6), "A2"), ("k1", D(2020, 1, 7), "A"), ("k2", D(2020, 1, 20), "C"),
            ("k2", D(2020, 3, 1), "D")]
    sat = spark.createDataFrame([(k, d, h, h.lower()) for k, d, h in rows],
                                "customer_pk string, load_date date, customer_hashdiff string, customer_name string")
    hub = sat.select("customer_pk").distinct()
    p = pit(hub, "customer_pk", spine, {"s": sat})
    via_pit = scd2(resolve(p, sat, "customer_pk", "s_ldts", ["customer_hashdiff", "customer_name"]),
                   "customer_pk", "as_of_date", "customer_hashdiff", ["customer_name"])
    via_spine = scd2(versions_on_spine(sat, "customer_pk", spine, ["customer_hashdiff", "customer_name"]),
                     "customer_pk", "as_of_date", "customer_hashdiff", ["customer_name"])
    cols = ["customer_sk", "customer_pk", "customer_name", "valid_from", "valid_to", "is_current"]
    assert sorted(via_pit.select(*cols).collect()) == sorted(via_spine.select(*cols).collect())


def test_asof_join_matches_brute_force(spark):
    left = [(1, "k", D(2020, 1, 5)), (2, "k", D(2020, 1, 1)), (3, "k", D(2020, 1, 3)), (4, None, D(2020, 1, 9)),
            (5, "z", D(2020, 1, 9)), (6, "k", D(2020, 1, 5))]
    right = [("k", D(2020, 1, 2), "a"), ("k", D(2020, 1, 5), "b"), ("z", D(2020, 1, 10), "c")]
    ldf = spark.createDataFrame(left, "id int, key string, t date")
    rdf = spark.createDataFrame(right, "key string, rt date, v string")
    got = {(r.id, r.v, r.matched) for r in asof_join(ldf, rdf, ["key"], "t", "rt", ["v"], matched_ts="matched").collect()}
    want = set()
    for i, k, t in left:
        cands = [(rt, v) for kk, rt, v in right if kk == k and rt <= t]
        best = max(cands) if cands else (None, None)
        want.add((i, best[1], best[0]))
    assert got == want


def test_row_positions_are_contiguous_in_order(spark):
    df = spark.createDataFrame([(k,) for k in [5, 3, 3, 9, 1, 7, 7, 7, 2]], "k int")
    got = sorted((r.row_pos, r.k) for r in row_positions(df, ["k"], partitions=3).collect())
    assert [p for p, _ in got] == list(range(1, 10))
    assert [k for _, k in got] == sorted([5, 3, 3, 9, 1, 7, 7, 7, 2])


def test_row_positions_of_many_rows_survive_a_write(spark, tmp_path):
    df = spark.range(120_000).selectExpr("CAST(pmod(xxhash64(id), 40000) AS BIGINT) AS k", "repeat('x', 20) AS carried")
    row_positions(df, ["k"]).write.parquet(str(tmp_path / "numbered"))
    rows = spark.read.parquet(str(tmp_path / "numbered")).orderBy("row_pos").select("row_pos", "k").collect()
    assert [r.row_pos for r in rows] == list(range(1, 120_001))
    assert all(a.k <= b.k for a, b in zip(rows, rows[1:]))


def test_incremental_pit_gains_new_days_for_all_keys(spark):
    day = lambda n: dt.date(1992, 1, n)
    hub = spark.createDataFrame([("a",), ("b",)], "pk string")
    sat = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("b", day(5))], "pk string, load_date date")
    old, new = DateSpine(day(1), day(4)), DateSpine(day(1), day(7))
    stored = pit(hub, "pk", old, {"s": sat})
    for changed in (None, hub.filter("pk = 'b'")):
        got = pit_incremental(stored, hub, "pk", new, {"s": sat}, changed_keys=changed)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, pit(hub, "pk", new, {"s": sat}).collect()))


def test_runs_keep_every_day_of_a_pointer(spark):
    spine = DateSpine("1995-01-01", "1995-03-01", 7)
    hub = spark.createDataFrame([("a",), ("b",), ("c",)], "pk string")
    sat = spark.createDataFrame([("a", D(1995, 1, 3)), ("a", D(1995, 2, 10)), ("b", D(1994, 1, 1))], "pk string, load_date date")
    rows = pit(hub, "pk", spine, {"s": sat})
    runs = pit_runs(rows)
    assert runs.count() == 5  # a: none yet, first, second; b: one; c: none yet
    back = runs.withColumn("as_of_date", F.explode(run_days())).select(*rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect()) and rows.count() == 3 * spine.size
    kept = without_keys(rows, spark.createDataFrame([("a",)], "pk string"), "pk")
    assert sorted(kept.collect()) == sorted(rows.filter("pk != 'a'").collect())
    assert sorted((r.pk, r.as_of_date) for r in pit_changes(rows).collect()) == [
        ("a", D(1995, 1, 1)), ("a", D(1995, 1, 8)), ("a", D(1995, 2, 12)), ("b", D(1995, 1, 1)), ("c", D(1995, 1, 1))]


def test_irregular_days_are_refused(spark):
    rows = spark.createDataFrame([("a", D(1995, 1, d)) for d in (1, 2, 5)], "pk string, as_of_date date")
    with pytest.raises(Exception, match="one spine"):
        pit_runs(rows).select(run_days()).collect()
