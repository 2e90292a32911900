"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from hashvault.llm import similar_sets


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in ids)


def made_up_rows():
    """Texts with edits of every strength, so that many pairs lie close to the limit."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randint(0, 3000)}"
    rows = []
    for size in [1, 2, 4, 5, 6, 7, 9, 12, 20, 40, 70, 120, 300, 700]:
        base = [word() for _ in range(size)]
        for edits in range(12):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size * edits // 200))):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = [word()]
            rows.append(" ".join(text))
    passage = " ".join(word() for _ in range(60))  # shared by texts that aren't similar otherwise
    rows += [" ".join([passage, *(word() for _ in range(50))]) for _ in range(40)]
    rows += [rows[50], rows[50].upper(), None, "", " \n", "The  end", "the end"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = sorted(tuple(r) for r in similar_sets.similar_groups(docs).collect())
    want = brute(rows)
    assert got == want
    kept = similar_sets.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


def test_shingles_that_one_set_has_come_first_and_those_of_most_sets_last(spark):
    sets = {1: [1, 2, 3, 4, 5], 2: [2, 3, 4, 5, 6], 3: [4, 5, 8, 9], 4: [5, 8, 9, 4]}
    rows = [(node, len(s), [v << 6 for v in s]) for node, s in sets.items()]
    found = similar_sets._by_rarity(spark.createDataFrame(rows + rows[3:], "node long, n long, shingles array<long>")).collect()
    level = {r.node: [(x >> 58, x & (1 << 58) - 1) for x in r.shingles] for r in found}
    assert {r.node: (r.n, r.own) for r in found} == {1: (5, 1), 2: (5, 1), 3: (4, 0), 4: (4, 0)}
    assert level[1] == [(0, 1), (1, 2), (1, 3), (2, 4), (2, 5)]
    assert level[3] == [(1, 8), (1, 9), (2, 4), (2, 5)]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 400), (400, 450)], "node long, pivot long")
    roots = {r.node: r.root for r in similar_sets.components(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 301)) and roots[500] == roots[450] == 400


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id int, text string")
    got = sorted(map(str, similar_sets.similar_groups(docs).collect()))
    assert len(got) == 4 and sum("component_id=1" in r for r in got) == 3
    assert similar_sets.similar_groups(docs.limit(0)).count() == 0
    more = docs.union(docs.sparkSession.createDataFrame([(None, "c d"), (None, None)], docs.schema))
    kept = [(r.doc_id, r.text) for r in similar_sets.one_of_each_group(more).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b"), (2, None), (None, "a b"), (None, "c d"), (None, None)], key=str)


def test_shingles_of_each_row():
    texts = ["a b c d e f", "A B", None, "a b c d e f a b c d e f"]
    value, first = similar_sets.shingle_sets(pa.array(texts))
    assert list(first[1:] - first[:-1]) == [len(shingle_set(t)) for t in texts]
