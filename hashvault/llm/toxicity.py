"""Toxicity by a classifier chain.

One linear model for each category, in order; each also sees the probabilities of the categories before it.
While training, those come from models that haven't seen the row (out-of-fold), so a later model learns to
trust an earlier one only as far as it deserves.  Features are the presence of words and of word beginnings,
which also catch inflected forms and words that were never labelled.

Training uses at most ``max_rows`` labelled documents of each kind, chosen by a hash of their id; every
document is scored over its whole text, in one pass without a shuffle.

Defined cases: a null or empty text has no features and gets the intercepts' probability; a category with
only one kind of label has that label's probability; repeated rows are scored alike; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import table

BEGINNINGS = (4, 5)  # bytes


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature hash) pairs, ordered by row."""
    w = words.split(texts, words.ALPHANUMERIC)
    row, size = w.rows(), w.end - w.start
    padded = np.concatenate([words.ALPHANUMERIC[w.data], np.zeros(8, np.uint8)])
    found = [w.hash] + [words.hash_stretches(padded, w.start, np.minimum(size, n)) * words.MIX for n in BEGINNINGS]
    row, value = np.tile(row, len(found)), np.concatenate(found)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, steps: int = 8) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    keep = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        w = w - np.linalg.solve(curve, x.T @ (p - y) + keep * w)
    return w


class Chain:
    """Linear models of all categories over a small vocabulary of telling features."""

    def __init__(self, row: np.ndarray, value: np.ndarray, labels: np.ndarray, vocabulary: int = 150, folds: int = 4):
        n = len(labels)
        known, at, count = np.unique(value, return_inverse=True, return_counts=True)
        chosen = []
        for y in labels.T:  # features that positive rows have more often than chance
            positive = np.bincount(at, weights=y[row], minlength=len(known))
            share = y.mean() if n else 0.0
            z = (positive - count * share) / np.sqrt(count * share * (1 - share) + 1)
            z[count < 4] = 0
            chosen.append(np.argsort(-z)[:vocabulary])
        self.vocabulary = known[np.unique(np.concatenate(chosen))]
        x = self.matrix(row, value, n)
        fold, self.models = np.arange(n) % folds, []
        self.held_out = np.zeros((n, labels.shape[1]))
        for c, y in enumerate(labels.T):
            seen = np.hstack([x, self.held_out[:, :c]])
            if y.min(initial=1) == y.max(initial=0):
                self.models.append(np.append(np.zeros(seen.shape[1]), 30.0 if n and y[0] else -30.0))
                self.held_out[:, c] = y
                continue
            for f in range(folds):
                model = _fit_linear(seen[fold != f], y[fold != f])
                self.held_out[fold == f, c] = _logistic(seen[fold == f] @ model[:-1] + model[-1])
            self.models.append(_fit_linear(seen, y))

    def matrix(self, row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, len(self.vocabulary)), np.float32)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, value), len(self.vocabulary) - 1)
            hit = self.vocabulary[at] == value
            out[row[hit], at[hit]] = 1
        return out

    def score(self, row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Probability of each category for each of n rows."""
        seen = self.matrix(row, value, n)
        for model in self.models:
            seen = np.hstack([seen, _logistic(seen @ model[:-1] + model[-1])[:, None]])
        return seen[:, len(self.vocabulary):]


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 2000) -> Chain:
    """A chain from at most max_rows documents that have the last category and three times as many others."""
    labels = labels.filter(" AND ".join(f"`{c}` IS NOT NULL" for c in categories)).dropDuplicates(["doc_id"])
    order = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    last = F.col(categories[-1]) == 1
    chosen = order.filter(last).limit(max_rows).union(order.filter(~last).limit(3 * max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            row, value = features(batch.column("text"))
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("y"), words.lists(value.view(np.int64), first, pa.int64())],
                                             ["y", "found"])

    known = chosen.select(F.col("doc_id").alias("id"), F.array(*(F.col(c).cast("double") for c in categories)).alias("y"))
    rows = docs.join(known, F.col("doc_id") == F.col("id")).orderBy(F.xxhash64("doc_id")).select("text", "y").mapInArrow(
        run, "y array<double>, found array<long>").toArrow()
    found, y = rows["found"].combine_chunks(), np.array(rows["y"].to_pylist(), float)
    row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    return Chain(row, found.flatten().to_numpy().view(np.uint64), y.reshape(len(found), len(categories)))


def score(docs: DataFrame, chain: Chain, categories: list[str]) -> DataFrame:
    """(doc_id, the probability of each category) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            p = chain.score(*features(batch.column("text")), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(float)) for c in p.T)],
                                             ["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(["doc_id long", *(f"`{c}` double" for c in categories)]))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being unfit and toxic, and whether it counts as toxic."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("p_unfit"),
                                                   F.col("toxic").alias("p_toxic"))
    categories = ["p_unfit", "p_toxic"]
    return score(docs, fit(docs, labels, categories), categories).withColumn("toxic", F.col("p_toxic") >= 0.5)
