"""Words of whole text columns as numpy arrays over Arrow's own buffers.

A word is a run of bytes that a 256-entry table maps to non-zero values; the table also folds bytes
(upper to lower case).  No Python object is made per word, and a batch is worked off in slices of a
few megabytes, so memory stays bounded by the slice or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def _table(separators: list[int], lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[separators] = 0
    return table


WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: Runs of anything but ASCII white space; NUL bytes count as part of a word.
PLAIN = _table(WHITE_SPACE, lower=False)
PLAIN[0] = 1
#: The same with A-Z in lower case.
LOWER = _table(WHITE_SPACE, lower=True)
LOWER[0] = 1
#: Runs of digits, letters and non-ASCII characters, A-Z in lower case.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


@dataclass
class Words:
    """Word i of the slice is bytes start[i] to end[i]; row r has words first[r] to first[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive entries, row ends not regarded; empty when there are fewer."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * MIX2 + hashes[k:k + count])
    return out


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of about ``size`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    part = np.cumsum(sizes, dtype=np.int64) // size
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, len(part)]):
        if b > a:
            yield batch.slice(a, b - a)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    data, offsets = buffers(texts)
    folded = np.concatenate([table[data], np.zeros(8, np.uint8)])
    inside = folded[:len(data) + 1] != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets] = inside[offsets]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    ends = inside[:-1] & (~inside[1:] | cut[1:])
    start, end = np.flatnonzero(starts[:-1]), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_stretches(folded, start, end - start))


def hash_stretches(folded: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each stretch; eight bytes must follow the last one."""
    eight = np.ndarray((len(folded) - 7,), "<u8", folded, strides=(1,))  # the eight bytes from each position on
    keep = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    out = mix(length.astype(np.uint64) + MIX)
    left, at = length, np.arange(len(start))
    done = 0
    while len(at):
        piece = eight[start[at] + done] & keep[np.minimum(left, 8)]
        out[at] = mix((out[at] ^ piece) * MIX2)
        done += 8
        more = left > 8
        at, left = at[more], left[more] - 8
    return out


def per_row(values: np.ndarray, first: np.ndarray, kind=np.int64) -> np.ndarray:
    """Sum of values (one for each word) of every row."""
    total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return total[first[1:]] - total[first[:-1]]


def covered(n: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """True for each of n positions that lies in one of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change)[:n] > 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for lengths[0] entries, then the same of starts[1], and so on."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths) + np.repeat(starts, lengths)


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))
