"""Remove passages that occur more than once in the corpus, by super-k-mer partitioning.

Every window of consecutive words has a minimiser: the sequence of a few words within it whose hash is
smallest.  Neighbouring windows mostly share theirs, and equal windows always do.  So a run of windows with
one minimiser travels as one packed string to the minimiser's bucket, where its windows are sorted and
counted by their exact words.

* A minimiser that occurs once can't be in a repeated window, so only runs with a repeated one travel.
  The places of runs are exchanged first, without text.
* A minimiser in more than ``hot`` runs (a passage that a large part of the corpus shares) would fill one
  task.  Equal runs are found by digest first, and count as repeated as a whole.  The windows of one run of
  each kind are then counted under 128-bit digests, added up before they are shuffled.

Defined cases: a null or empty text has no words; a text shorter than the window stays whole; repeated
rows count as occurrences of each other; rows that share a doc_id share what is found in any of them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import stored, table

SEED = 8  # words of a minimiser
RUN = "array<struct<first: int, n: int, seed: bigint>>"


def _runs(window: int):
    """Every run of windows with one minimiser as (seed, doc_id, first word, number of windows)."""
    span = window - SEED + 1  # places for the minimiser in a window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            w = words.split(batch.column("text"))
            seeds = words.grams(w.hash, SEED)
            # The smallest of span neighbours, by doubling the stretch looked at.  The place breaks ties:
            # equal windows then have equal seeds, and a run ends where the seed's place changes.
            low, reach = np.arange(len(seeds)), 1
            while reach < span:
                step = min(reach, span - reach)
                a, b = low[:-step], low[step:]
                low, reach = np.where(seeds[b] < seeds[a], b, a), reach + step
            row = w.rows()
            at = np.flatnonzero(row[:len(low)] == row[window - 1:]) if len(row) >= window else np.zeros(0, np.int64)
            low = low[at]
            new = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (row[at][1:] != row[at][:-1])])[:len(at)])
            begin = at[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds[low[new]].view(np.int64)), batch.column("doc_id").take(pa.array(row[begin])),
                 pa.array(begin - w.first[row[begin]], pa.int32()),
                 pa.array(np.diff(np.append(new, len(at))), pa.int32())], ["seed", "doc_id", "first", "n"])

    return run


def _pack(window: int):
    """The words of each listed run as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            out = []
            for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                w = (text or "").encode().split()
                for r in runs:
                    end = r["first"] + r["n"] + window - 1
                    if end > len(w):  # a run of another text with this doc_id
                        continue
                    out.append((doc_id, r["first"], r["n"], r["seed"], b" ".join(w[r["first"]:end])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5,
                                                [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()])],
                ["doc_id", "first", "n", "seed", "packed"])

    return run


def _digests(window: int):
    """A digest of each window of packed runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b, "packed")):
            out = []
            for doc_id, first, packed in zip(*(c.to_pylist() for c in batch.columns)):
                w = packed.split(b" ")
                out += [(doc_id, first + i, hashlib.md5(b" ".join(w[i:i + window])).digest())
                        for i in range(len(w) - window + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 3, [pa.int64(), pa.int32(), pa.binary()])],
                ["doc_id", "first", "digest"])

    return run


def _count(window: int):
    """Stretches of windows that occur twice or more in their bucket; rows arrive sorted by seed.

    All windows of runs with equal words are repeated.  Otherwise one run of each kind is cut into its windows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, bucket in groupby(rows(batches), key=lambda r: r[3]):
            kinds = defaultdict(list)  # packed words: the runs that have them
            for doc_id, first, n, _, packed in bucket:
                kinds[packed].append((doc_id, first, n))
            windows = []
            for packed, places in kinds.items() if len(kinds) > 1 else ():
                ends = np.flatnonzero(np.frombuffer(packed + b" ", np.uint8) == 0x20).tolist()
                starts = [0, *(e + 1 for e in ends)]
                windows += [(packed[starts[i]:ends[i + window - 1]], packed, i) for i in range(places[0][2])]
            windows.sort(key=itemgetter(0))
            again = defaultdict(set)
            for a, b in pairwise(windows):
                if a[0] == b[0]:
                    again[a[1]].add(a[2])
                    again[b[1]].add(b[2])
            for packed, places in kinds.items():
                if len(places) > 1:
                    out += places
                elif packed in again:
                    (doc_id, first, _), = places
                    at = np.array(sorted(again[packed]))
                    out += [(doc_id, first + int(part[0]), len(part))
                            for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)]
            if len(out) > 100_000:
                yield _stretches(out)
                out = []
        yield _stretches(out)

    return run


def _stretches(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*sorted(found, key=str)) if found else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, [pa.int64(), pa.int32(), pa.int32()])], ["doc_id", "first", "n"])


def repeated_windows(docs: DataFrame, window: int = 35, hot: int = 2000) -> DataFrame:
    """(doc_id, first, n): stretches of n windows, each of which occurs elsewhere too."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    runs = stored(docs.mapInArrow(_runs(window), "seed long, doc_id long, first int, n int"), "runs")
    counts = runs.groupBy("seed").agg(F.count("*").alias("c")).filter("c > 1")
    shared = stored(runs.join(counts, "seed").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("c") <= hot, F.struct("first", "n", "seed"))).cast(RUN).alias("cold"),
        F.collect_list(F.when(F.col("c") > hot, F.struct("first", "n", "seed"))).cast(RUN).alias("hot")), "shared-runs")

    def packed(which: str) -> DataFrame:
        chosen = shared.filter(F.size(which) > 0).select(F.col("doc_id").alias("d"), F.col(which).alias("runs"))
        return docs.join(chosen, F.expr("doc_id <=> d")).select("doc_id", "text", "runs").mapInArrow(
            _pack(window), "doc_id long, first int, n int, seed long, packed binary")

    cold = packed("cold").repartition("seed").sortWithinPartitions("seed").mapInArrow(
        _count(window), "doc_id long, first int, n int")
    common = stored(packed("hot").withColumn("digest", F.md5("packed")), "common-runs")
    kinds = common.groupBy("digest").agg(F.count("*").alias("c"), F.min(F.struct("doc_id", "first", "packed")).alias("one"))
    equal = common.join(kinds.filter("c > 1"), "digest", "left_semi").select("doc_id", "first", "n")
    single = stored(kinds.select("one.*").mapInArrow(_digests(window), "doc_id long, first int, digest binary"), "windows")
    again = single.groupBy("digest").agg(F.count("*").alias("c")).filter("c > 1")
    alone = single.join(again, "digest", "left_semi").select("doc_id", "first", F.lit(1).alias("n"))
    return cold.union(alone).union(equal)


def remove_repeats(docs: DataFrame, window: int = 35, hot: int = 2000) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text's words outside repeated windows, joined by spaces."""
    found = repeated_windows(docs, window, hot).groupBy(F.col("doc_id").alias("d")).agg(
        F.collect_list(F.struct("first", "n")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            out, listed = [], batch.column("found")
            pairs = [listed.flatten().field(c).to_numpy() for c in ("first", "n")]
            ends = np.cumsum(pc.fill_null(listed.value_lengths(), 0).to_numpy())[:-1]
            found = zip(*(np.split(x, ends) for x in pairs))
            for text, (first, many) in zip(batch.column("text").to_pylist(), found):
                w = (text or "").encode().split()
                n = len(w)
                if len(first):
                    own = first + many + window - 1 <= n
                    gone = words.covered(n, first[own], many[own] + window - 1)
                    w = [w[i] for i in np.flatnonzero(~gone)]
                out.append((n, n - len(w), b" ".join(w)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns[:2], columns[2].cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.join(found, F.expr("doc_id <=> d"), "left").select("doc_id", "text", "found").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeated passages take, and a digest of what is left."""
    out = remove_repeats(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
