"""Counts against the library's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hashvault.llm import token_counts

# Made-up texts with odd white space, strings like special tokens and characters without a piece.
ODD = [None, "", " ", "  ", "a", "a ", " a", "a  b   c ", "\n", "a\n b\r\n\tc", "<s> </s><unk> <0x0A>", "▁ ▁▁ a▁ b", "\x00 \x00",
       "日本語 の文　 と 語", "é \xa0 è\x85 x", "\U0001f600 \U0001f600\U0001f600", "x" * 3000, "ab" * 2000, "日本" * 900,
       "a" + " " * 500 + "b", "  ​ x", "word\x7f \x1f next", "é e ́"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("long", [7, 50, token_counts.LONG])
def test_parts_and_stretches_keep_the_count(long):
    rng = random.Random(3)
    signs = "  \n\tabcdeABC.,<>▁éß日本のя　\xa0\U0001f600\x00"
    texts = ODD + ["".join(rng.choices(signs, k=rng.randint(1, 120))) for _ in range(3000)]
    with open(model_file(), "rb") as f:
        counter = token_counts.Counter(f.read(), long)
    model = SentencePieceProcessor(model_file=model_file())
    got = counter.lengths(pa.array(texts))
    for text, n in zip(texts, got.tolist()):
        assert n == len(model.encode(text or "")), repr(text)


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, 7, "row") for i, t in enumerate(ODD)] + [(None, "two words", 8, None)] * 2,
                                 "doc_id int, text string, n_tokens int, `a.b` string")
    model = SentencePieceProcessor(model_file=model_file())
    out = token_counts.count_tokens(docs, model_file(), limit=3)
    assert out.columns == ["doc_id", "text", "a.b", "n_bytes", "n_tokens", "over_limit"]
    rows = out.collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        n = len(model.encode(r.text or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 3)
    assert token_counts.count_tokens(docs.limit(0), model_file()).count() == 0


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(4, "a b", 1)], "doc_id int, text string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    row, = token_counts.token_counts(spark, str(tmp_path)).collect()
    assert row.asDict() == {"doc_id": 4, "n_bytes": 3, "n_tokens": 2, "over_limit": False}
