"""Round trips, and sampled frequencies against an enumeration of the lattice."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from hashvault.llm import segmentations as seg


def all_paths(vocabulary, text):
    """Every segmentation of a short text with its probability."""
    known = {vocabulary.pieces[i]: (i, w) for i, w in zip(vocabulary.id[:-1].tolist(), vocabulary.weight)}

    def walk(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                piece, weight = known[rest[:n]]
                for path, p in walk(rest[n:]):
                    yield (piece, *path), weight * p

    paths = dict(walk(text))
    total = sum(paths.values())
    return {path: p / total for path, p in paths.items()}


def samples(vocabulary, text, k, runs):
    """The k segmentations of equal texts with different keys."""
    keys = np.arange(runs, dtype=np.uint64)
    sampler = seg.Sampler(vocabulary, pa.array([text] * runs), keys)
    draws = [sampler.draw(t) for t in range(k)]
    with np.errstate(over="ignore"):
        return [seg._without_replacement(sampler, draws, r, key) for r, key in enumerate(seg.words.mix(keys + np.uint64(9)))]


def test_samples_follow_the_probabilities_without_replacement():
    vocabulary = seg.Vocabulary(seg.default_model())
    want = all_paths(vocabulary, b" the cat")
    first, second, runs = Counter(), Counter(), 4000
    for a, b, c in samples(vocabulary, " the cat", 3, runs):
        assert len({tuple(x[0].tolist()) for x in (a, b, c)}) == 3 and a[2] >= b[2] >= c[2]
        for x in (a, b, c):
            assert abs(np.exp(x[1]) - want[tuple(x[0].tolist())]) < 1e-6
        first[tuple(a[0].tolist())] += 1
        second[tuple(b[0].tolist())] += 1
    for path in sorted(want, key=want.get)[-5:]:
        assert abs(first[path] / runs - want[path]) < 0.04
        after = sum(p * want[path] / (1 - p) for other, p in want.items() if other != path)
        assert abs(second[path] / runs - after) < 0.04


def test_pieces_stand_anywhere_in_a_long_stretch():
    vocabulary = seg.Vocabulary(seg.default_model())
    text = " " + "日本" * 6
    want = all_paths(vocabulary, text.encode())
    for found in samples(vocabulary, text, 2, 300):
        assert len({tuple(x[0].tolist()) for x in found}) == 2
        assert all(np.isclose(np.exp(x[1]), want[tuple(x[0].tolist())], rtol=1e-6) for x in found)
    assert max(map(len, vocabulary.pieces)) == vocabulary.longest


def test_a_short_text_gives_all_its_segmentations():
    vocabulary = seg.Vocabulary(seg.default_model())
    want = all_paths(vocabulary, b" ab")
    got, = samples(vocabulary, " ab", len(want) + 5, 1)
    assert {tuple(x[0].tolist()) for x in got} == set(want)


def test_round_trip_of_whole_texts(spark):
    texts = ["The cat  sat.\nOn\tthe mat ", " ", "\n\n x", "日本語 и кириллица \U0001f600 ▁ \x00", "x" * 5000, "a " * 3000,
             None, "", "é" * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2), (0, texts[0], 3)],
                                 "doc_id int, text string, seed int")
    vocabulary = seg.Vocabulary(seg.default_model())
    rows = seg.encode(docs, seg.default_model(), k=3).collect()
    assert len(rows) == len(texts) + 2 and rows[0].segmentations is not None
    for r in rows:
        found = [tuple(s.pieces) for s in r.segmentations]
        assert len(set(found)) == len(found) and (found or not r.text)
        assert all(vocabulary.decode(f) == r.text for f in found)
        assert all(0 <= s.inclusion <= 1 for s in r.segmentations)
    same = [r.segmentations for r in rows if r.doc_id == 0]
    assert same[0] == same[1]
    assert seg.encode(docs.limit(0), seg.default_model()).count() == 0
