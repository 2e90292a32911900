"""Choose training documents by importance resampling.

Two generative models over hashed words and word pairs, one of text labelled good (the target) and one of
the whole corpus (raw), give every document a weight: the ratio of its probabilities under both.  Adding
Gumbel noise to the log-weights and taking the k largest draws k documents without replacement in
proportion to their weights.

The raw model counts every document.  The target model counts at most ``max_target`` good documents, chosen
by a hash of their id.  Both are vectors of fixed size, added up per task before anything is shuffled.

Defined cases: a null or empty text has log-weight 0; repeated rows get the same noise and are kept or left
together, as are other exact ties at the limit; without labelled rows all weights are equal; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import stored, table

BUCKETS = 1 << 15


def features(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and every pair of neighbours."""
    row = w.rows()
    pairs = words.grams(w.hash, 2)
    same = row[:len(pairs)] == row[1:]
    bucket = np.concatenate([w.hash, pairs[same]]) % np.uint64(BUCKETS)
    return np.concatenate([row, row[:len(pairs)][same]]), bucket.astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in (part for b in batches for part in words.slices(b)):
        row, bucket = features(words.split(batch.column("text")))
        total[0] += np.bincount(bucket, minlength=BUCKETS)
        target = batch.column("target").to_numpy(zero_copy_only=False)
        total[1] += np.bincount(bucket[target[row]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """log(target probability / raw probability) of each bucket, both smoothed by one count a bucket."""
    known = good_ids.select(F.col("doc_id").alias("good")).distinct()
    marked = docs.join(known, F.col("doc_id") == F.col("good"), "left").select("text", F.expr("good IS NOT NULL AS target"))
    rows = (marked.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas().set_index("bucket"))
    raw, target = (rows[c].reindex(range(BUCKETS), fill_value=0).to_numpy() + 1.0 for c in ("raw", "target"))
    if target.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def limit_of_top(rows: DataFrame, column: str, k: int, small: int = 50_000) -> float:
    """The k-th largest value, found by narrowing the range until few rows are left in it."""
    rows = rows.select(F.col(column).alias("x"))
    while (n := rows.count()) > small:
        share = 1 - k / n
        low, high = rows.agg(F.percentile_approx("x", [max(0.0, share - 0.002), min(1.0, share + 0.002)], 5000)).first()[0]
        above = rows.filter(F.col("x") > high).count()
        inside = rows.filter(F.col("x").between(low, high))
        if low == high or above >= k:
            return high
        rows, k = inside, k - above
    return rows.orderBy(F.desc("x")).limit(max(k, 1)).agg(F.min("x")).first()[0]


def resample(docs: DataFrame, good_ids: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, score, kept): the sample holds ``share`` of all documents."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ratio = log_ratios(docs, good_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b)):
            row, bucket = features(words.split(batch.column("text")))
            weight = np.bincount(row, weights=ratio[bucket], minlength=batch.num_rows)
            key = batch.column("key").to_numpy().view(np.uint64)
            u = ((words.mix(words.mix(key + np.uint64(seed))) >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weight), pa.array(weight - np.log(-np.log(u)))],
                                             ["doc_id", "log_weight", "score"])

    scored = stored(docs.withColumn("key", F.xxhash64("doc_id")).mapInArrow(
        run, "doc_id long, log_weight double, score double"), "weights")
    n = scored.count()
    limit = limit_of_top(scored, "score", round(share * n)) if n else 0.0
    return scored.withColumn("kept", F.col("score") >= limit)


def good_sample(spark: SparkSession, folder: str, max_target: int = 10_000) -> DataFrame:
    """Every document's weight and whether the sample holds it; its size is the share of good labels."""
    labels = table(spark, folder, "labels").filter("quality IS NOT NULL")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.filter("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
    return resample(table(spark, folder, "documents"), good, 1.0 if share is None else share)
