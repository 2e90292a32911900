"""Find periodic runs of words in texts, and collapse each to its first period.

A run is a stretch of words that repeats itself with some period, at least twice, and can't be made longer.  It ends
with a square: the same words twice in a row, after which the next word breaks the period.  These squares are found
in an enhanced suffix array of each text, kept as plain arrays:

* Suffixes are sorted by prefix doubling, and the ranks of every round stay.  They give the common prefix of
  neighbours in the suffix array (the LCP array) by binary search.
* An entry of the LCP array divides an LCP interval of some depth into two children.  For each suffix i of the
  smaller child, the inverse suffix array (ISA) tells whether suffix i + depth or i - depth lies in the other one.  If so, a
  square starts there.  As the smaller child has at most half of the suffixes, n log n tests suffice.
* A square is moved to the left for as long as its words keep the period.  Squares that lie in a run with the same
  end belong to that run.

Only suffixes whose first words occur twice in their text take part, since any long enough run holds a square of at
least ``min_length / 4`` words a side.  A batch is worked off in slices of whole texts, so memory is bounded by the slice or by
the longest text, to some hundred bytes a word.

Defined cases: null and empty texts have no words and no runs; words are separated by ASCII white space and compared
as they stand; repeated rows and rows without an id are treated like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.llm import words

RUNS = "array<struct<start: long, length: long, period: long>>"
SLICE_BYTES = 2 << 20
TESTS = 1 << 20  # suffixes tested at once


def _rank(key: np.ndarray) -> np.ndarray:
    """Place of each key among all, equal keys sharing the first one."""
    order = np.argsort(key)
    ordered = key[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    out = np.empty(len(key), np.int64)
    out[order] = np.repeat(new, np.diff(np.append(new, len(key))))
    return out


def _levels(word: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, and those whose first ``least`` words aren't unique.

    Only suffixes of equal rank are looked at again.  Every text ends with a word of its own, so their next words
    belong to the same text.
    """
    levels, n = [_rank(word)], len(word)
    at, repeated = np.arange(n), None
    while True:
        h, rank = 1 << len(levels) - 1, levels[-1]
        at = at[np.bincount(rank, minlength=n)[rank[at]] > 1]
        if h == least:
            repeated = at
        if not len(at):
            return levels, at if repeated is None else repeated
        key = rank[at] * n + rank[at + h]
        order = np.argsort(key)
        at, key, group = at[order], key[order], rank[at[order]]
        same = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = np.repeat(new, np.diff(np.append(new, len(at)))) - np.repeat(same, np.diff(np.append(same, len(at))))
        levels.append(rank.copy())
        levels[-1][at] = group + first


def _next_below(values: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """First place after each one of ``at`` with a value below its limit; the last value must be below all limits."""
    tree = [values]  # smallest values of 1, 2, 4, ... places
    while len(tree[-1]) > 1:
        low = np.append(tree[-1], tree[-1][-1]) if len(tree[-1]) % 2 else tree[-1]
        tree.append(np.minimum(low[::2], low[1::2]))
    x, level = at + 1, np.full(len(at), -1)
    for t, low in enumerate(tree):
        hit = (level < 0) & (x % 2 == 1)
        hit[hit] = low[x[hit]] < limit[hit]
        level[hit] = t
        x = np.where(level < 0, (x + 1) // 2, x)
    for t in reversed(range(len(tree) - 1)):
        down = np.flatnonzero(level > t)
        x[down] *= 2
        x[down] += tree[t][x[down]] >= limit[down]
    return x


def _squares(word: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length (``least`` or more) of all squares that the next word doesn't carry on."""
    levels, at = _levels(word, least)
    none = np.zeros(0, np.int64)
    if not len(at):
        return none, none
    isa = levels[-1]
    at = at[np.argsort(isa[at])]
    size, n = len(at), len(word)
    place = np.full(n, -1)  # ISA within these suffixes
    place[at] = np.arange(size)
    lcp = np.zeros(size + 1, np.int64)  # lcp[k] words are common to suffixes k - 1 and k
    a, b = at[:-1].copy(), at[1:].copy()
    for t in reversed(range(len(levels))):
        same = levels[t][a] == levels[t][b]
        lcp[1:-1] += same << t
        a, b = a + (same << t), b + (same << t)
    lcp[lcp < least] = 0
    node = np.flatnonzero(lcp)
    depth = lcp[node]
    high = _next_below(lcp, node, depth)
    low = size - _next_below(lcp[::-1], size - node, depth + 1)
    left = node - low <= high - node  # the smaller child
    start, count = np.where(left, low, node), np.where(left, node - low, high - node)
    other, end = np.where(left, node, low), np.where(left, high, node)
    found = [(none, none)]
    edges = np.flatnonzero(np.diff(np.cumsum(count) // TESTS, prepend=-1))
    for x, y in zip(edges, [*edges[1:], len(node)]):
        many = count[x:y]
        i, d = at[words.ragged(start[x:y], many)], np.repeat(depth[x:y], many)
        low_, high_ = np.repeat(other[x:y], many), np.repeat(end[x:y], many)
        for square, partner in ((i, i + d), (i - d, i - d)):
            p = place[np.clip(partner, 0, n - 1)]
            hit = (p >= low_) & (p < high_) & (partner >= 0)
            found.append((square[hit], d[hit]))
    return tuple(map(np.concatenate, zip(*found)))


def _moved_left(word: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The first place from which on all words up to ``at`` keep the period."""
    at, open_, size = at.copy(), np.flatnonzero(at), 16
    while len(open_):
        span = np.minimum(at[open_], size)
        i = words.ragged(at[open_] - span, span)
        differs = np.where(word[i] != word[i + np.repeat(period[open_], span)], i, -1)
        last = np.maximum.reduceat(differs, np.cumsum(span) - span)
        at[open_] = np.where(last < 0, at[open_] - span, last + 1)
        open_ = open_[(last < 0) & (at[open_] > 0)]
        size *= 2
    return at


def runs(word: np.ndarray, min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least min_length words, by start and period.

    The sequence may hold many texts, if no word occurs in two of them and each ends with a word of its own.
    """
    # A run of period q holds squares of half length q, 2 q, ...; one of these is at least ``least``.
    least = 1 << (min_length // 4 + 1).bit_length() - 1
    start, period = _squares(word, least)
    end = start + 2 * period
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    out = [(start[:0],) * 3]
    while len(start):
        first = np.flatnonzero(np.diff(end, prepend=-1))
        begin = _moved_left(word, start[first], period[first])
        out.append((begin, end[first] - begin, period[first]))
        rest = start < np.repeat(begin, np.diff(np.append(first, len(end))))
        start, period, end = start[rest], period[rest], end[rest]
    start, length, period = map(np.concatenate, zip(*out))
    long = length >= min_length
    start, length, period = start[long], length[long], period[long]
    several = period < 2 * least - 1  # perhaps of periods that are too short for a square of their own
    for q in reversed(range(1, least)):
        smaller = several.copy()
        for k in range(2 * least - 2):
            smaller &= word[start + k] == word[start + k + q]
        period = np.where(smaller, q, period)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(split: words.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row with one space between them."""
    at = np.flatnonzero(kept)
    row = np.searchsorted(split.first, at, side="right") - 1
    followed = np.append(row[1:] == row[:-1], False)[:len(at)]
    size = split.end[at] - split.start[at] + followed
    body = np.append(split.data, np.uint8(0x20))[words.ragged(split.start[at], size)]
    ends = np.cumsum(size)
    body[ends[followed] - 1] = 0x20
    offsets = np.append(0, ends)[np.searchsorted(at, split.first)]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body))


def _of_slice(texts: pa.Array, min_length: int) -> pa.Array:
    split = words.split(texts)
    rows, n = len(texts), len(split.start)
    row = split.rows()
    # A word for itself ends every text, and equal words of different texts differ.
    own = words.mix(np.arange(rows, dtype=np.uint64) + words.MIX2)
    word = np.zeros(n + rows, np.uint64)
    at = np.arange(n) + row
    word[at] = words.mix(split.hash ^ own[row])
    word[split.first[1:] + np.arange(rows)] = own
    start, length, period = runs(word, min_length)
    of = np.searchsorted(split.first[1:] + np.arange(rows), start, side="right")
    start = start - of  # number of the word in the slice
    repeated = words.covered(n, start + period, length - period)
    fields = [pa.array(x, pa.int64()) for x in (start - split.first[of], length, period)]
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(rows + 1)), pa.int32()),
                                      pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, _joined(split, ~repeated).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = 12, text: str = "text") -> DataFrame:
    """The rows of docs with their runs and the text without the repetitions in them.

    ``runs`` lists start (number of the word), length and period in words, by start and period.  ``collapsed`` holds
    the words that no run contains after its first period, with one space between them.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def find(column: pa.Array) -> pa.Array:
        parts = [_of_slice(part.column("text"), min_length)
                 for part in words.slices(pa.RecordBatch.from_arrays([column], ["text"]), size=SLICE_BYTES)]
        return pa.concat_arrays(parts)

    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(F.struct(*own).alias("row"), find(text).alias("found"))
    return found.select("row.*", "found.runs", "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select(F.col("doc_id").cast("long"), "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
