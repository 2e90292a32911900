"""Find benchmark passages in training texts with suffix arrays of the training texts.

Every slice of the training texts is a shard with a suffix array of its own.  Each suffix of the benchmark
items is placed in it by binary search; the better of its two neighbours is its longest verbatim match
there.  A match of at least ``window`` words (or of a whole shorter item) is an occurrence, and the stretch
of the suffix array around it holds all its locations.  Suffixes that start with fewer benchmark words than
the shortest window can't match and stay out of the array, which leaves a small part of ordinary text.

The documents are neither shuffled nor collected.  The benchmark travels to the tasks in blocks of at most
BLOCK_BYTES of text; each block is one more step over the documents in the same pass.

Defined cases: null or empty texts have no words and match nothing; repeated documents are judged alike;
items with the same id count once; an item without id matches but isn't counted; extra columns of the
documents pass unchanged through ``drop_contaminated``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import table

BLOCK_BYTES = 4 << 20


class SuffixRanks:
    """Ranks of all suffixes of a sequence by doubling; level k orders them by their first 2**k entries."""

    def __init__(self, ids: np.ndarray):
        self.levels = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
        while len(ids) and self.levels[-1].max() + 1 < len(ids):
            rank, step = self.levels[-1], 1 << len(self.levels) - 1
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:] + 1
            self.levels.append(np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of entries that the suffixes at a and b (two different places) have in common."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            n += (self.levels[k][a + n] == self.levels[k][b + n]).astype(np.int64) << k
        return n


class Benchmark:
    """Items with their words as indexes into a sorted vocabulary of word hashes."""

    def __init__(self, items: list[tuple], window: int):
        w = words.split(pa.array([text for _, text in items], pa.string()), words.ALPHANUMERIC)
        self.names = [name for name, _ in items]
        self.vocabulary, self.ids = np.unique(w.hash, return_inverse=True)
        self.first, self.item = w.first, w.rows()
        size = np.diff(w.first)
        self.window = np.minimum(size, window)[self.item]
        self.offset = np.arange(len(self.item)) - w.first[self.item]
        self.starts = self.offset + self.window <= size[self.item]
        self.shortest = int(self.window.min()) if len(self.window) else 0

    def search(self, w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in a shard as (first word, number of words), and pairs (row, item) that occur."""
        none = np.zeros(0, np.int64)
        if not self.shortest or not len(w.hash):
            return none, none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, w.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == w.hash
        # Stretches of benchmark words within a row; only those as long as the shortest window matter.
        row = w.rows()
        edge = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (row[1:] != row[:-1]), [True]]))
        long = known[edge[:-1]] & (np.diff(edge) >= self.shortest)
        begin, length = edge[:-1][long], np.diff(edge)[long]
        if not len(begin):
            return none, none, none, none
        place = words.ragged(begin, length)

        # One sequence of items and stretches, each closed by an entry that occurs nowhere else.
        def closed(ids: np.ndarray, size: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
            out = np.empty(len(ids) + len(size), np.int64)
            stop = np.cumsum(size + 1) - 1
            out[stop] = mark + np.arange(len(size))
            own = np.ones(len(out), bool)
            own[stop] = False
            out[own] = ids
            return out, np.flatnonzero(own)

        sizes = np.diff(self.first)
        mark = len(self.vocabulary)
        tests, test_at = closed(self.ids, sizes, mark)
        shard, shard_at = closed(at[place], length, mark + len(sizes))
        shard_at = shard_at + len(tests)
        ranks = SuffixRanks(np.concatenate([tests, shard]))
        rank = ranks.levels[-1]

        array = np.argsort(rank[shard_at])
        suffixes = shard_at[array]
        shared = ranks.common(suffixes[:-1], suffixes[1:])
        mine = np.flatnonzero(self.starts)
        found = np.searchsorted(rank[suffixes], rank[test_at[mine]])
        near = np.stack([np.maximum(found - 1, 0), np.minimum(found, len(suffixes) - 1)])
        match = np.stack([ranks.common(test_at[mine], suffixes[n]) for n in near])
        best = match.argmax(axis=0)
        longest, neighbour = match.max(axis=0), near[best, np.arange(len(mine))]

        hits = []
        for size in np.unique(self.window):
            block = np.concatenate([[0], np.cumsum(shared < size)])  # suffixes with the same first size words
            ok = (self.window[mine] == size) & (longest >= size)
            item, group = np.unique(np.stack([self.item[mine[ok]], block[neighbour[ok]]]), axis=1)
            order = np.argsort(group, kind="stable")
            item, group = item[order], group[order]
            low, high = np.searchsorted(group, block), np.searchsorted(group, block, side="right")
            where = np.flatnonzero(high > low)
            start = place[array[where]]
            pair_item = item[words.ragged(low[where], (high - low)[where])]
            pair_row = np.repeat(row[start], (high - low)[where])
            pairs = np.unique(np.stack([pair_row, pair_item]), axis=1)
            hits.append((start, np.full(len(start), size), *pairs))
        return tuple(np.concatenate(x) for x in zip(*hits))


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most BLOCK_BYTES of text, or of one item."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        more = len((text or "").encode())
        if block and size + more > BLOCK_BYTES:
            yield Benchmark(block, window)
            block, size = [], 0
        block.append((item, text))
        size += more
    yield Benchmark(block, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The text of each row (body) and its other columns (row), beside n_words, hit stretches and items found."""
    found = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("body"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start: bigint, n_words: bigint>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    for block in _blocks(benchmark, window):
        found = found.mapInArrow(_step(block), found.schema)
    return found


def _step(block: Benchmark):
    """Adds what one block of the benchmark finds to the spans and items found so far."""
    names = np.array(block.names, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b, "body")):
            w = words.split(batch.column("body"), words.ALPHANUMERIC)
            start, length, row, item = block.search(w)
            old = batch.column("spans")
            if len(old.flatten()):
                before = np.repeat(np.arange(len(old)), old.value_lengths().to_numpy())
                start = np.concatenate([start, old.flatten().field("start").to_numpy() + w.first[before]])
                length = np.concatenate([length, old.flatten().field("n_words").to_numpy()])
            hit = words.covered(len(w.hash), start, length)
            rows = w.rows()
            joined = hit[1:] & hit[:-1] & (rows[1:] == rows[:-1]) if len(hit) else hit
            begin = np.flatnonzero(hit & ~np.concatenate([[False], joined])[:len(hit)])
            end = np.flatnonzero(hit & ~np.concatenate([joined, [False]])[:len(hit)]) + 1
            spans = pa.StructArray.from_arrays(
                [pa.array(begin - w.first[rows[begin]], pa.int64()), pa.array(end - begin, pa.int64())],
                ["start", "n_words"])
            listed = [set(x) for x in batch.column("items").to_pylist()]
            for r, name in zip(row, names[item]):
                listed[r].add(name)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("body"), pa.array(np.diff(w.first), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, w.first), pa.int32()), spans),
                 pa.array([sorted(x - {None}) for x in listed], pa.list_(pa.string()))],
                ["row", "body", "n_words", "spans", "items"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of docs without any benchmark passage."""
    clean = find_passages(docs, benchmark, window).filter(F.size("spans") == 0)
    return clean.select(*(F.col("body" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["n_words"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        "spans")
