"""Held-out accuracy of the classifier chain on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hashvault.llm import toxicity


def made_up_rows(n, seed):
    """Texts of invented words; the made-up stems grumf- and zzork- stand for toxic language."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(n):
        text = [word() for _ in range(rng.randint(5, 300))]
        mild, strong = rng.random() < 0.3, False
        if mild:
            text.insert(rng.randrange(len(text)), "grumf" + word())
            strong = rng.random() < 0.5
            if strong:
                text.insert(rng.randrange(len(text)), "ZZORK" + word())
        rows.append((i, " ".join(text), int(mild), int(strong)))
    return rows


def test_unseen_forms_are_found_and_clean_texts_left_alone(spark):
    schema = "doc_id long, text string, mild int, strong int"
    train = made_up_rows(600, 1) + [(9000, None, 0, 0), (9001, "", 0, 0), (9002, "x", None, 1)]
    docs = spark.createDataFrame(train, schema)
    chain = toxicity.fit(docs, docs.select("doc_id", "mild", "strong"), ["mild", "strong"])
    test = made_up_rows(300, 2) + [(None, None, 0, 0), (1, "", 0, 0), (1, "", 0, 0)]
    out = toxicity.score(spark.createDataFrame(test, schema), chain, ["mild", "strong"]).collect()
    assert len(out) == len(test)
    assert np.mean([(r.mild > 0.5) == bool(t[2]) for r, t in zip(out, test)]) > 0.98
    assert np.mean([(r.strong > 0.5) == bool(t[3]) for r, t in zip(out, test)]) > 0.98


def test_one_kind_of_label_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "c", 0)], "doc_id long, text string, bad int")
    chain = toxicity.fit(docs, docs, ["bad"])
    assert all(r.bad < 0.01 for r in toxicity.score(docs, chain, ["bad"]).collect())
    empty = toxicity.fit(docs.limit(0), docs.limit(0), ["bad"])
    assert toxicity.score(docs, empty, ["bad"]).count() == 2


def test_features_are_distinct_words_and_beginnings():
    row, value = toxicity.features(pa.array(["the the them", None, "a"]))
    assert np.bincount(row, minlength=3).tolist() == [4, 0, 2]  # the, them, a; and their beginnings
    assert len(set(zip(row.tolist(), value.tolist()))) == len(row)
