"""Texts cut into stretches that tokenizers encode independently of each other.

A stretch starts at a space that follows visible text.  No token of the supported tokenizers covers text on
both sides of such a place: pieces hold spaces only in front, and byte-level patterns match white space either
alone or before a word.  So the tokens of a text are those of its stretches in order, and equal stretches of a
batch need encoding only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashvault.llm import words

#: Characters beyond ASCII that some tokenizer treats like a space; no cut follows them.
SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u2060\u2581\u3000\ufeff" + "".join(map(chr, range(0x2000, 0x200C)))
_CODES = {n: [int.from_bytes(c.encode(), "big") for c in SPACES if len(c.encode()) == n] for n in (2, 3)}
BATCH_BYTES = 1 << 18


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct stretches of the texts, each with a space put in front, and where they stand.

    Row r consists of the distinct stretches index[first[r]:first[r + 1]].  Null and empty texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    data, offsets = words.buffers(texts)
    new = np.zeros(len(data), bool)
    at = np.flatnonzero(data[1:] == 0x20) + 1
    before = data[at - 1]
    new[at[(before > 0x20) & (before < 0x7F)]] = True
    far = at[before >= 0x80]  # such a byte follows another one at least, and the space in front of the text
    last = [data[far - k].astype(np.int64) for k in (1, 2, 3)]
    pair = last[0] + (last[1] << 8)
    new[far[~np.isin(pair, _CODES[2]) & ~np.isin(pair + (last[2] << 16), _CODES[3])]] = True
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(new)
    listed = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(data)).astype(np.int64)),
                                              pa.py_buffer(data))
    coded = listed.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(start, offsets)


def batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about equal numbers of bytes."""
    for part in words.slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=size):
        yield part.column("text").to_pylist()
