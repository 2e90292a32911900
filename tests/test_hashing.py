"""Hash keys, hashdiffs and surrogate keys on small rows built here, odd values included."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_bucket, hash_key, hashdiff, surrogate_key


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_hash_key_vectors(spark):
    df = spark.createDataFrame([(1, " abc ", None, "")], "a long, b string, c string, d string")
    r = df.select(
        hash_key("a").alias("k1"), hash_key("b").alias("k2"), hash_key("a", F.lit(2)).alias("k3"),
        hash_key("a", "c").alias("k4"), hash_key("c").alias("k5"), hash_key("d").alias("k6"),
        hash_key("c", "d").alias("k7"), hash_key("a", "a", F.lit(3)).alias("k8"),
    ).first()
    assert r.k1 == "c4ca4238a0b923820dcc509a6f75849b" == md5("1")
    assert r.k2 == md5("ABC")
    assert r.k3 == "729188b9d5ba230834bfe4b537111c28" == md5("1||2")
    assert r.k4 == md5("1||^^")
    assert r.k5 is None and r.k6 is None and r.k7 is None
    assert r.k8 == md5("1||1||3")


def test_hashdiff_sorted_never_null_and_case_blind(spark):
    df = spark.createDataFrame(
        [(None, None, Decimal("5.50"), "x"), (None, None, Decimal("5.50"), " X ")],
        "p string, q string, m decimal(12,2), n string",
    )
    rows = df.select(
        hashdiff({"b_col": "p", "a_col": "q"}).alias("h1"),
        hashdiff({"money": "m", "name": "n"}).alias("h2"),
        hashdiff({"money": "m", "name": "n"}, case_sensitive=True).alias("h3"),
    ).collect()
    assert rows[0].h1 == "8dcffd779e848ff7273b6caeb4698d1e" == md5("^^||^^")
    assert rows[0].h2 == rows[1].h2 == md5("5.50||X")
    assert rows[0].h3 != rows[1].h3


def test_surrogate_key_keeps_raw_text(spark):
    df = spark.createDataFrame([("abc", "2024-01-02")], "k string, d string").withColumn("d", F.to_date("d"))
    r = df.select(surrogate_key("k", "d").alias("s"), surrogate_key(F.lit(None).cast("string"), "d").alias("n")).first()
    assert r.s == md5("abc-2024-01-02")
    assert r.n == md5("^^-2024-01-02")


def test_hash_bucket_is_stable_and_in_range(spark):
    df = spark.range(1000).select(hash_bucket("id", 2).alias("b"))
    values = {r.b for r in df.collect()}
    assert values == {0, 1}
    first = int(md5("17")[:8], 16) % 2
    assert spark.range(17, 18).select(hash_bucket("id", 2).alias("b")).first().b == first
