"""Rule statistics against plain Python, and held-out accuracy of the forest."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from hashvault.llm import quality_rules as rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)]


def test_counts_equal_plain_python():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "|", "\t"]) for _ in range(n)) for n in range(120)]
    texts += [None, "", "\n\n", " x\n x\nx", "a b c a b c"]
    counts, _ = rules.statistics(pa.array(texts))
    assert counts.tolist() == [brute(t) for t in texts]


def made_up_rows(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))
    rows = [(i, prose(rng.randint(60, 200)), 1) for i in range(120)]
    rows += [(200 + i, " ".join(w.upper() + "!!" for w in prose(90).split()), 0) for i in range(30)]
    rows += [(300, None, 1), (301, "", None), (302, "short", 1), (None, prose(80), None), (1, rows[1][1], 1)]
    return rows


def test_junk_goes_and_prose_stays(spark):
    rows = made_up_rows(spark)
    docs = spark.createDataFrame([(i, t, "k") for i, t, _ in rows], "doc_id long, text string, shares string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i is not None], "doc_id long, quality int")
    kept = rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted([*range(120), 1]) and ids.count(None) == 1
    assert rules.keep_good(docs, labels.limit(0)).count() == 120 + 30 + 2  # only the fixed rules
    assert rules.keep_good(docs.limit(0), labels).count() == 0


def test_an_outlier_has_a_short_path():
    data = np.random.default_rng(1).normal(size=(500, 3))
    forest = rules.IsolationForest(data)
    depth = forest.depth(np.array([[0, 0, 0], [8, 8, 8]], float))
    assert depth[1] < depth[0] - 2


def test_the_threshold_counts_every_labelled_text(spark, monkeypatch):
    """Made-up texts: far more than the trees are grown on, and of those held out every one is counted."""
    monkeypatch.setattr(rules, "TREES", 2)
    monkeypatch.setattr(rules, "TREE_ROWS", 8)
    rows = made_up_rows(spark)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[:150]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:150]], "doc_id long, quality int")
    counted = []
    separate = rules.QualityModel.separate
    monkeypatch.setattr(rules.QualityModel, "separate",
                        lambda self, depth, good, bad: (counted.append(good.sum() + bad.sum()), separate(self, depth, good, bad)))
    rules.fit(rules.measure(docs), labels)
    held_out = docs.selectExpr("pmod(xxhash64(doc_id), 3) = 0 AS test").filter("test").count()
    assert counted == [held_out] and held_out > 2 * 8
