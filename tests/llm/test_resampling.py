"""Importance resampling on made-up rows."""

from __future__ import annotations

import random

from hashvault.llm import resampling


def test_target_like_documents_are_drawn(spark):
    rng = random.Random(1)
    text = lambda letters: " ".join(rng.choice(letters) * rng.randint(1, 3) for _ in range(60))
    rows = [(i, text("abcdef")) for i in range(150)] + [(200 + i, text("uvwxyz")) for i in range(50)]
    rows += [(500, None), (500, None), (None, "")]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id long, text string, score double")
    good = spark.createDataFrame([(i,) for i in range(0, 150, 3)] + [(None,)], "doc_id long")
    out = resampling.resample(docs, good, share=150 / 203).collect()
    kept = [r.doc_id for r in out if r.kept]
    assert len(out) == 203 and abs(len(kept) - 150) <= 3
    assert sum(i is not None and i < 150 for i in kept) >= 147
    assert len({r.score for r in out if r.doc_id == 500}) == 1
    assert resampling.resample(docs.limit(0), good, 0.5).count() == 0
    assert sum(r.kept for r in resampling.resample(docs, good.limit(0), 0.5).collect()) in (101, 102, 103)


def test_the_sample_follows_the_weights():
    """With Gumbel noise, the largest score is at row i with a chance in proportion to its weight."""
    import numpy as np

    weight = np.array([1.0, 2.0, 5.0])
    noise = np.random.default_rng(3).gumbel(size=(20000, 3))
    share = np.bincount((np.log(weight) + noise).argmax(axis=1)) / 20000
    assert np.abs(share - weight / weight.sum()).max() < 0.02


def test_limit_of_top_is_the_kth_value(spark):
    values = spark.range(30000).selectExpr("cast(pmod(xxhash64(id), 1000003) AS double) AS x")
    ordered = sorted((r.x for r in values.collect()), reverse=True)
    for k in (1, 777, 15000, 30000):
        assert resampling.limit_of_top(values, "x", k, small=500) == ordered[k - 1]
