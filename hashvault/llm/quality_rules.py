"""Quality rules: an isolation forest over rule statistics of each text.

The statistics say how far a text is outside the ordinary range of each rule.  Random splits separate an
unusual row from the rest after few steps, so a short path marks an anomalous text; the path length below
which a text is rejected is the one that best separates the rows labelled good and bad.  Two fixed rules reject a text whatever the forest says:
fewer than 50 words, or more than half of its words in 3-word windows that occur twice or more in it.

Defined cases: a null or empty text has no words and is rejected; without labelled rows of both kinds
only the fixed rules decide; repeated rows are judged alike; extra columns pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import stored, table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = words._table([0x0A], lower=False)
LINES[0] = 1
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:=+/\\_~^@{}[]()\"", np.uint8))
BYTE = np.arange(256)
#: Ordinary range of each statistic: characters per word, then shares of characters (symbols, other marks,
#: capitals, digits), of lines (repeated) and of words (equal to the one before, in repeated windows).
ORDINARY = np.array([[3, 12], [0, .03], [0, .05], [0, .25], [0, .2], [0, .3], [0, .1], [0, .4]], np.float32).T
UPPER, DIGIT, CHARACTER = (BYTE >= 65) & (BYTE <= 90), (BYTE >= 48) & (BYTE <= 57), (BYTE & 0xC0) != 0x80

#: Trees of the forest, and rows that each of them is grown on.
TREES, TREE_ROWS = 100, 256


def _again(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: equal to another of its row; equal to an earlier one of its row."""
    order = np.lexsort((value, row))
    same = (row[order][1:] == row[order][:-1]) & (value[order][1:] == value[order][:-1])
    any_, later = np.zeros(len(row), bool), np.zeros(len(row), bool)
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    later[order[1:]] = same
    return any_, later


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts named in COUNTS and what the forest judges, one row for each text."""
    w = words.split(texts)
    _, offsets = words.buffers(texts)
    rows, n = w.rows(), np.diff(w.first)

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[w.data], dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    chars, spaces = of_bytes(CHARACTER), of_bytes(np.isin(BYTE, words.WHITE_SPACE))
    lines = words.split(texts, LINES)
    filled = np.searchsorted(w.start, lines.end) > np.searchsorted(w.start, lines.start)
    line_rows = lines.rows()[filled]
    _, dup = _again(line_rows, lines.hash[filled])
    n_lines, n_dup = (np.bincount(line_rows, weights=x, minlength=len(n)).astype(np.int64) for x in (None, dup))

    windows = words.grams(w.hash, 3)
    inside = rows[:len(windows)] == rows[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    twice, _ = _again(rows[at], windows[at])
    repeated = words.per_row(words.covered(len(rows), at[twice], 3), w.first)
    stutter = np.zeros(len(rows), bool)
    stutter[1:] = (w.hash[1:] == w.hash[:-1]) & (rows[1:] == rows[:-1])

    counts = np.stack([n, chars - spaces, of_bytes(SYMBOLS), n_dup, repeated], axis=1)
    size, solid = np.maximum(n, 1), np.maximum(chars - spaces, 1)
    shares = np.stack([
        counts[:, 1] / size, counts[:, 2] / solid, of_bytes(MARKS) / solid, of_bytes(UPPER) / solid,
        of_bytes(DIGIT) / solid, n_dup / np.maximum(n_lines, 1), words.per_row(stutter, w.first) / size,
        repeated / size,
    ], axis=1).astype(np.float32)
    return counts, np.maximum(0, np.maximum(ORDINARY[0] - shares, shares - ORDINARY[1]))


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


class IsolationForest:
    """Random splits of small samples; ``depth`` gives the mean path length of each row to a thousandth."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            nodes: list[tuple[int, float, int, int, float]] = []
            self._grow(part, 0, int(np.ceil(np.log2(max(2, sample)))), rng, nodes)
            self.trees.append([np.array(x) for x in zip(*nodes)])

    def _grow(self, part, depth, limit, rng, nodes) -> int:
        """Append the subtree of part: (feature, split, left, right, path length at a leaf)."""
        me = len(nodes)
        low, high = part.min(axis=0), part.max(axis=0)
        open_ = np.flatnonzero(high > low)
        n = len(part)
        rest = 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)
        nodes.append((-1, 0.0, me, me, depth + rest))
        if depth < limit and n > 1 and len(open_):
            f = int(rng.choice(open_))
            cut = float(rng.uniform(low[f], high[f]))
            left = self._grow(part[part[:, f] <= cut], depth + 1, limit, rng, nodes)
            right = self._grow(part[part[:, f] > cut], depth + 1, limit, rng, nodes)
            nodes[me] = (f, cut, left, right, 0.0)
        return me

    def depth(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, cut, left, right, length in self.trees:
            at = np.zeros(len(rows), np.int64)
            while len(inner := np.flatnonzero(feature[at] >= 0)):
                node = at[inner]
                low = rows[inner, feature[node]] <= cut[node]
                at[inner] = np.where(low, left[node], right[node])
            total += length[at]
        return np.round(total / max(1, len(self.trees)), 3)


class QualityModel:
    """The forest and the least path length of a kept text."""

    def __init__(self, forest: IsolationForest | None = None):
        self.forest, self.least = forest, 0.0

    def separate(self, depth: np.ndarray, good: np.ndarray, bad: np.ndarray) -> None:
        """Set the threshold from the numbers of good and bad texts at each path length, in rising order."""
        if good.sum() and bad.sum():
            # A good text that is lost weighs as much as a bad one that stays, whatever their numbers.
            gain = (np.cumsum(bad) - bad) / bad.sum() - (np.cumsum(good) - good) / good.sum()
            self.least = float(depth[np.argmax(gain)])

    def judge(self, shares: np.ndarray) -> np.ndarray:
        return self.forest.depth(shares) if self.forest else np.zeros(len(shares))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, the counts, shares) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            counts, shares = statistics(batch.column("text"))
            listed = words.lists(shares.ravel(), np.arange(len(shares) + 1) * shares.shape[1], pa.float32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T.copy()), listed],
                                             ["doc_id", *COUNTS, "shares"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "shares array<float>"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def fit(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from all labelled documents that pass the fixed rules.

    An isolation forest consists of trees over a few hundred rows each; their rows are drawn by a hash of the id from two
    thirds of the documents.  The threshold counts every document of the other third.  The driver gets the trees' rows
    and one row for each path length, of which there are some thousands at most.
    """
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    drawn = F.xxhash64("doc_id")
    rows = stored(measured.filter("n_words >= 50 AND 2 * n_repeat_words <= n_words").join(known, "doc_id").select(
        "doc_id", drawn.alias("drawn"), (F.pmod(drawn, F.lit(3)) == 0).alias("test"), "shares", "good"), "labelled-rules")
    grown = rows.filter("NOT test").orderBy("drawn", "doc_id").select("shares").limit(TREES * TREE_ROWS).toPandas()
    kinds = rows.filter("test").select("good").distinct().count()
    if len(grown) < 2 or kinds < 2:
        return QualityModel()
    model = QualityModel(IsolationForest(np.stack(grown["shares"]).astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shares = pc.list_flatten(batch.column("shares")).to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(model.judge(shares)), batch.column("good")], ["depth", "good"])

    found = rows.filter("test").select("shares", "good").mapInArrow(run, "depth double, good boolean").groupBy("depth").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("depth").toPandas()
    model.separate(*(found[c].to_numpy() for c in ("depth", "good", "bad")))
    return model


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its rule counts, the forest's path length and whether it is kept."""
    measured = stored(measure(table(spark, folder, "documents")), "rule-statistics")
    model = fit(measured, table(spark, folder, "labels"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
                shares = pc.list_flatten(batch.column("shares")).to_numpy().reshape(len(counts), -1)
                depth, failed = model.judge(shares), base_failed(counts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:6], pa.array(failed), pa.array(~failed & (depth >= model.least)),
                     pa.array(depth)], ["doc_id", *COUNTS, "base_failed", "kept", "path_length"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean",
                        "path_length double"])
    return measured.mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that pass, with all their columns; texts are judged where they stand, not shuffled."""
    model = fit(measure(docs), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            counts, shares = statistics(batch.column("text"))
            good = ~base_failed(counts) & (model.judge(shares) >= model.least)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
