"""Alignments of whole texts against a comparison of all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hashvault.llm import token_alignment

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


def spans(parts):
    out, at = [], 0
    for i, p in parts:
        out.append((i, at, at + len(p)))
        at += len(p)
    return out


def brute(texts):
    """Counts and groups of each text, from tokens of whole texts."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)
    a, b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*shown}))}
    of_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    every, links = [], []
    for text in texts:
        x = spans([(i, of_a(i)) for i in a.encode(" " + text, add_special_tokens=False).ids]) if text else []
        ids = b.encode(text or "")
        y = spans([(i, of_b(i)) for i in ids])
        if text and b"".join(map(of_b, ids)) != (" " + text).encode():
            x, y = [], []
        every.append((x, y))
        links.append([(i, j) for i, s, e in x for j, t, f in y if s < f and t < e])
    count = Counter(pair for pairs in links for pair in pairs)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    for (x, y), pairs in zip(every, links):
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (x, y))
                          for low, high in zip([0, *cuts], cuts))
        yield (len(x), len(y), len(cuts), len(pairs), groups, sum(count[p] == highest[p[1]] for p in pairs),
               sum(count[p] for p in pairs))


def test_whole_texts_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 700)  # several slices
    rng = random.Random(5)
    vocabulary = ["the", "straße", "日本語", "don't", "12,345.67", "naïveté", "\U0001f600", "<|endoftext|>", "</s>", "\n", "\t",
                  "", "", "\xa0", "supercalifragilistic", "a▁b", "é", "　", "I'LL"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "  ", "a ", "x" * 300, "▁", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2)],
                                 "doc_id int, text string, groups int").repartition(3)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    out = token_alignment.count_links(token_alignment.align_tokens(docs, *files))
    assert out.columns == ["doc_id", *token_alignment.NUMBERS, "groups", "n_best", "count_sum"]
    got = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    assert len(got) == len(texts) + 1
    for i, want in enumerate(brute([*texts, "no id"])):
        assert got[i if i < len(texts) else None] == want, repr([*texts, "no id"][i])
    assert token_alignment.count_links(token_alignment.align_tokens(docs.limit(0), *files)).count() == 0


def test_registered_digests(spark, tmp_path):
    texts = ["Two words", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_alignments(spark, str(tmp_path)).collect()}
    (*numbers, groups, best, total), _ = brute(texts)
    assert got == {0: (*numbers, best, total, sha256(groups.encode()).hexdigest()), 1: (0,) * 6 + ("",)}
