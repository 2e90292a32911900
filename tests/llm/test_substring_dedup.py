"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from hashvault.llm import substring_dedup


def brute(rows, window):
    lists = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    count = Counter(tuple(w[i:i + window]) for w in lists for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, lists):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    text = lambda n, v=5000: [f"é{rng.randint(0, v)}" for _ in range(n)]
    passages = [text(n) for n in (11, 12, 13, 30, 80)]
    rows = []
    for i in range(60):
        parts = [x for _ in range(3) for x in (text(rng.randint(0, 25)), rng.choice(passages))]
        rows.append((i, " \n".join(w for p in parts for w in p)))
    rows += [(70, " ".join(text(40, 1))), (71, "a " * 50), (72, None), (73, ""), (74, rows[3][1]), (75, "short text"),
             (76, "x" * 5000 + " y"), (None, rows[4][1])]
    return rows


def test_what_is_left_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    want = brute(rows, 12)
    for hot in (2000, 5, 0):  # few, some and all minimisers are counted window by window
        got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept)
                     for r in substring_dedup.remove_repeats(docs, 12, hot).collect())
        assert got == want


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m")] * 2, "doc_id int, text string")
    assert [r.kept for r in substring_dedup.remove_repeats(docs, 12).collect()] == ["", ""]
    assert substring_dedup.remove_repeats(docs.limit(1), 12).first().n_removed == 0
    assert substring_dedup.remove_repeats(docs.limit(0), 12).count() == 0
