"""Runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hashvault.llm import periodic_runs


def brute(w, min_length=12):
    """(start, length, smallest period) of every run of a list of words."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                if i - start + q >= max(2 * q, min_length):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic(rng, n, letters):
    part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
    return (part * n)[:n]


def made_up_words(rng):
    letters = "ab" if rng.random() < 0.5 else "abcdefgh"
    return [x for _ in range(rng.randint(0, 5))
            for x in (periodic(rng, rng.randint(0, 40), letters) if rng.random() < 0.7 else
                      [rng.choice(letters) for _ in range(rng.randint(0, 20))])]


@pytest.mark.parametrize("min_length", [4, 12, 30])
def test_all_runs_of_random_words(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        w = made_up_words(rng)
        word = np.array([ord(x) for x in w] + [0], np.uint64)
        got = list(zip(*(x.tolist() for x in periodic_runs.runs(word, min_length))))
        assert got == brute(w, min_length), "".join(w)


def test_long_runs_take_no_quadratic_time():
    word = np.append(np.ones(300_000, np.uint64), np.uint64(0))
    assert [x.tolist() for x in periodic_runs.runs(word)] == [[0], [300_000], [1]]


def test_rows_of_a_table(spark):
    rng = random.Random(8)
    texts = [" \n".join(made_up_words(rng)) for _ in range(200)]
    texts += [None, "", " \t", "é " * 40 + "x", "la " * 3000, texts[0], "a b " * 6 + "a c", "x\xa0y " * 12]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, texts[3], 6)] * 2,
                                 "doc_id int, text string, runs int")
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "runs", "collapsed"]
    rows = out.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        w = [x for x in (r.text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        want = brute(w)
        assert [tuple(x) for x in r.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    from hashlib import sha256

    sha = lambda x: sha256(x.encode()).hexdigest()
    docs = spark.createDataFrame([(1, "a b " * 7), (2, None)], "doc_id int, text string")
    one, two = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one) == (1, 1, 0, 14, 2, 7000, sha("0,14,2\n"), sha("a b"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha(""))
