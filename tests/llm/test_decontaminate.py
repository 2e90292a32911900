"""Benchmark passages against a brute-force search."""

from __future__ import annotations

import random
import re

from hashvault.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window):
    out = []
    for doc_id, text in docs:
        doc, hit, found = word_list(text), set(), set()
        for item_id, item in items:
            item = word_list(item)
            size = min(window, len(item))
            wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((str(doc_id), len(doc), len(hit), sorted(found)))
    return sorted(out)


def random_rows(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("the a of x Y é 7".split()) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(50, None), (51, " - "), (3, "the the"), (52, "zz")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)] + [(90, None), (91, ""), (92, "The-THE a"), (92, "q")]
    return docs, items


def test_passages_equal_brute_force(spark, monkeypatch):
    for seed, block in ((1, 1 << 20), (2, 40)):  # the second takes the benchmark in many blocks
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        docs, items = random_rows(seed)
        found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id int, text string"),
                                            spark.createDataFrame(items, "item_id int, text string"), window=4)
        got = sorted((str(r.row.doc_id), r.n_words, sum(s.n_words for s in r.spans), r["items"])
                     for r in found.collect())
        assert got == brute(docs, items, 4)


def test_only_affected_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after", "x", 1), (2, passage[:20], None, 2), (None, None, "y", 3)],
                                 "doc_id int, text string, row string, n_words int")
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.n_words for r in kept.collect()} == {2, 3}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 3
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0
