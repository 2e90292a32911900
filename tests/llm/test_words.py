"""Word splitting against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hashvault.llm import words

TEXT = st.lists(st.one_of(st.none(), st.text(st.sampled_from("aB z09\n\t\x0b\x00éß-_|日"), max_size=40)), max_size=6)
PATTERNS = [(words.PLAIN, rb"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]


@settings(max_examples=150, deadline=None)
@given(TEXT)
def test_words_equal_the_pattern(texts):
    for table, pattern in PATTERNS:
        w = words.split(pa.array(texts, pa.string()), table)
        for r, text in enumerate(texts):
            body = (text or "").encode()
            body = body.lower() if table is words.ALPHANUMERIC else body
            want = re.findall(pattern, body)
            got = [w.data[a:b].tobytes() for a, b in zip(w.start[w.first[r]:w.first[r + 1]],
                                                         w.end[w.first[r]:w.first[r + 1]])]
            assert [g.lower() if table is words.ALPHANUMERIC else g for g in got] == want


def test_hashes_tell_words_apart():
    texts = [f"w{i} W{i} {'x' * i}y" for i in range(300)]
    w = words.split(pa.array(texts), words.PLAIN)
    assert len(np.unique(w.hash)) == 900
    low = words.split(pa.array(texts), words.LOWER)
    assert (low.hash[0::3] == low.hash[1::3]).all()


def test_slices_keep_every_row_in_order(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["aaaaaaaa", None, "", "b" * 50, "c", "d"])], ["text"])
    parts = [x for part in words.slices(batch) for x in part.column("text").to_pylist()]
    assert parts == batch.column("text").to_pylist()
