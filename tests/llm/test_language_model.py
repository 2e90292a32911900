"""The trie against a plain model in dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hashvault.llm import language_model as lm


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


class Plain:
    """The same estimates from dictionaries of n-grams."""

    def __init__(self, texts, order, least):
        self.order, self.count = order, [Counter() for _ in range(order + 1)]
        for t in texts:
            w = [None, *tokens(t)]
            for n in range(1, order + 1):
                for i in range(1, len(w)):
                    if i - n + 1 >= 0:
                        self.count[n][tuple(w[i - n + 1:i + 1])] += 1
        for n in range(2, order + 1):  # an n-gram needs its context among the kept ones
            self.count[n] = Counter({g: c for g, c in self.count[n].items()
                                     if c >= least and (n == 2 or g[:-1] in self.count[n - 1])})
        self.total, self.kinds = sum(self.count[1].values()), len(self.count[1])

    def chance(self, context, word):
        p = (self.count[1][(word,)] + 1) / (self.total + self.kinds + 1)
        for n in range(2, self.order + 1):
            c = tuple(context[len(context) - n + 1:])
            if len(c) < n - 1 or not self.count[n - 1][c]:
                break
            next_ = {g: x for g, x in self.count[n].items() if g[:-1] == c}
            total = self.count[n - 1][c]
            p = (max(next_.get((*c, word), 0) - lm.DISCOUNT, 0) / total
                 + (1 - sum(x - lm.DISCOUNT for x in next_.values()) / total) * p)
        return p

    def score(self, text):
        w = [None, *tokens(text)]
        return sum(math.log10(self.chance(w[:i], w[i])) for i in range(1, len(w)))


@pytest.mark.parametrize("least, options", [(1, {}), (2, {"min_count": 2})])
def test_scores_equal_the_plain_model(spark, least, options):
    rng = random.Random(6)
    text = lambda: " ".join(rng.choice("the The cat sat on a mat é".split()) for _ in range(rng.randint(0, 12)))
    train = [text() for _ in range(80)] + [None, ""]
    test = [text() for _ in range(30)] + [None, "", "unknown words here", "the unknown cat", "x" * 5000]
    plain = Plain(train, 3, least)
    docs = spark.createDataFrame([(t, 1) for t in train], "text string, n int")
    trie = lm.train(docs, **options)
    assert (trie.tokens, trie.vocabulary) == (plain.total, plain.kinds)
    rows = lm.score(spark.createDataFrame(list(enumerate(test)), "score_id int, text string"), trie, ["score_id"]).collect()
    for r in rows:
        w = tokens(test[r.score_id])
        assert r.n_tokens == len(w) and r.n_known == sum(plain.count[1][(x,)] > 0 for x in w)
        base = sum(math.log10((plain.count[1][(x,)] + 1) / (plain.total + plain.kinds + 1)) for x in w)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert abs(r.score - plain.score(test[r.score_id])) < 2e-3 * len(w)


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    row = lm.score(docs, lm.train(docs.limit(0)), ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_shards_find_their_keys():
    rng = np.random.default_rng(2)
    for top in (50, 10 ** 6, 2 ** 64 - 1):
        keys = np.unique(rng.integers(0, top, 400, dtype=np.uint64))
        shard = lm.Shard(np.frombuffer(lm.Shard.encode(keys, np.ones(len(keys)), np.arange(len(keys))), np.uint8))
        assert shard.find(keys).tolist() == list(range(len(keys)))
        others = np.setdiff1d(rng.integers(0, top, 400, dtype=np.uint64), keys)
        assert (shard.find(others) == -1).all()


def test_longer_ngrams_stay_dealt_over_parts(spark, monkeypatch):
    """Texts find their n-grams however these are dealt, also those of words too frequent for one part."""
    monkeypatch.setattr(lm, "PART_TOKENS", 150)
    rng = random.Random(7)
    texts = [" ".join(rng.choice("aaabcdefghijklmn") for _ in range(20)) for _ in range(60)] + ["a b " * 300]
    trie = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert trie.parts > 8 and trie.pairs.files and trie.grams.columns == ["part", "data"]
    plain, texts = Plain(texts, 3, 1), [*texts, "a new word", "b a new a"]
    rows = lm.score(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), trie, ["n"]).collect()
    assert sorted(r.n for r in rows) == list(range(len(texts)))
    assert all(abs(r.score - plain.score(texts[r.n])) < 2e-3 * r.n_tokens for r in rows)
