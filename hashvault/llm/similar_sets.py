"""Near-duplicate documents: a Jaccard join of word-shingle sets with partition-and-enumerate signatures.

Two sets with at least three quarters of their union in common differ in few elements for their size.  The
domain of shingles is cut into so many parts that one of them holds a single difference at most.  Each part
is cut into four again, and a set has a signature for every three of the four: the one with the difference
is left out of one of them, so two similar sets share a signature.  The number of parts depends on the size,
so sets carry signatures for their own size band and the next, where sets of similar size meet.

What keeps the work in proportion to the input:

* Documents with equal sets are one class from the start, however many there are.
* A class whose smallest shingle hashes (a uniform sample) hardly occur in other classes can't have a
  partner.  A pair exactly at the limit slips through with a chance below 1e-7.  Of the others, a class
  needs three quarters of its shingles in other classes too.
* Sets that share a signature are compared with the one that meets most others, the pivot.  Two others of them can only
  form a new link if one is too far from the pivot.  If that one has more than a quarter of its shingles beyond the
  pivot's, its partner has some of these too, and is looked for by the rarest of them.  What both lack of the pivot
  says nothing then, as all unrelated sets lack it.  Else the two depart from the pivot in the same shingles, added or
  missing, and are looked for by the rarest half.  A large group of copies with edits of their own is settled this way
  without comparing its members with each other.  No bucket is capped.

Defined cases: a document with fewer than five words has its whole word sequence as its only shingle; one
without words is alone; rows with equal doc_id count as linked; a row without doc_id has no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import stored, table

SHINGLE = 5
SKETCH = 40
BAND = np.log(4 / 3)
COMMON = np.uint64(1 << 58)  # shingles of several sets have numbers from here on


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, ascending within a row, and the offsets of the rows."""
    w = words.split(texts, words.LOWER)
    row, size = w.rows(), np.diff(w.first)
    full = words.grams(w.hash, SHINGLE)
    at = np.flatnonzero(row[:len(full)] == row[SHINGLE - 1:]) if len(full) else np.zeros(0, np.int64)
    rows, hashes = [row[at]], [full[at]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(size == n)
        if len(short):
            rows.append(short)
            hashes.append(words.grams(w.hash, n)[w.first[short]])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def _digests(value: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Two independent sums over each set."""
    return [pa.array(words.per_row(words.mix(value * salt), first, np.uint64).view(np.int64))
            for salt in (words.MIX, words.MIX2)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in words.slices(b)):
        value, first = shingle_sets(batch.column("text"))
        size = np.diff(first)
        low = np.minimum(size, SKETCH)
        sketch = value[words.ragged(first[:-1], low)].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), *_digests(value, first),
             words.lists(sketch, np.concatenate([[0], np.cumsum(low)]), pa.int64())], ["doc_id", "n", "a", "b", "low"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in words.slices(b)):
        value, first = shingle_sets(batch.column("text"))
        out = pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(np.diff(first)), words.lists(value.view(np.int64), first, pa.int64())],
            ["node", "n", "shingles"])
        yield out.filter(pa.compute.equal(_digests(value, first)[0], batch.column("a")))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For both size bands of each set: a hash of its content in three quarters of every part.

    Content with a shingle that no other set has is left out, as is content without any shingle.
    """
    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        size, node = batch.column("n").to_numpy(), batch.column("node").to_numpy()
        value = batch.column("shingles").flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(size)), size)
        own = value < COMMON
        content = words.mix(value * words.MIX2)
        # In a small set every shingle is a part of its own.  Similar sets differ in a quarter of them at most,
        # so their rarest quarter and one more must meet.
        few = (words.ragged(np.zeros(len(size), np.int64), size) <= size[row] // 4) & ~own
        for up in (0, 1):
            band = np.floor(np.log(size) / BAND) + up
            largest = np.exp(BAND * (band + 1))
            small = largest < 64
            label = words.mix(band.astype(np.uint64) + words.MIX)
            at = np.flatnonzero(few & small[row])
            found = [(words.mix(content[at] ^ label[row[at]]), row[at])]
            # Sets of the band differ in 2/7 of the largest size at most; four more parts make up for empty ones.
            parts = (np.floor(largest / 7) + 5).astype(np.uint64)[row]
            at = np.flatnonzero(~small[row])
            spot = words.mix(value[at] ^ words.MIX2)
            part, quarter = spot % parts[at], (spot >> np.uint64(40)) % np.uint64(4)
            order = np.lexsort((part, row[at]))
            at, part, quarter = at[order], part[order], quarter[order]
            r = row[at]
            start = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (part[1:] != part[:-1])])[:len(r)])
            for left_out in range(4 if len(at) else 0):
                used = quarter != left_out
                total = np.add.reduceat(np.where(used, content[at], np.uint64(0)), start)
                fit = (np.add.reduceat(used, start, dtype=np.int64) > 0) & (
                    np.add.reduceat(used & own[at], start, dtype=np.int64) == 0)
                place = part[start] * np.uint64(4) + np.uint64(left_out)
                found.append((words.mix(words.mix(total + place) ^ label[r[start]])[fit], r[start][fit]))
            signature, r = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(node[r])], ["signature", "node"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; root is the smallest node that its links reach.

    Large-star and small-star steps: each node's neighbours are hung on its smallest one until nothing moves.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges.union(edges.select("v", "u")) if larger else edges
        lowest = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = sides.join(lowest, "u")
        if larger:
            return hung.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        return hung.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest).distinct()

    edges = stored(links.select(F.greatest("node", "pivot").alias("u"), F.least("node", "pivot").alias("v")), "links")
    state = None
    while True:
        edges = stored(star(star(edges, True), False), "stars")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _by_rarity(sets: DataFrame) -> DataFrame:
    """Sets with three quarters of their shingles in others too, as (node, n, own, shingles).

    Shingles become numbers that sort by the power of two of how many sets have them; ``own`` counts those
    that only this set has.
    """
    each = sets.select("node", F.explode("shingles").alias("value"))
    common = each.groupBy("value").agg(F.count("*").alias("c")).filter("c > 1")
    level = F.when(F.col("c").isNull(), 0).otherwise(F.least(F.floor(F.log2("c")), F.lit(31))).cast("long")
    number = F.shiftleft(level, 58).bitwiseOR(F.shiftrightunsigned("value", 6))
    ranked = each.join(common, "value", "left").select("node", number.alias("number")).groupBy("node").agg(
        F.count_if(F.col("number") < int(COMMON)).alias("own"),
        F.sort_array(F.array_distinct(F.collect_list("number"))).alias("shingles"))
    # A repeated row brings its shingles again, so they are counted once they are distinct.
    sized = ranked.select("node", F.size("shingles").cast("long").alias("n"), "own", "shingles")
    return sized.filter("4 * own <= n")


def _apart(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (node, pivot) with the sizes n1 and n2 and the shingles that only the one or the other has."""
    one = sets.select("node", F.col("n").alias("n1"), F.col("shingles").alias("s1"))
    other = sets.select(F.col("node").alias("pivot"), F.col("n").alias("n2"), F.col("shingles").alias("s2"))
    return pairs.join(one, "node").join(other, "pivot").select(
        "node", "pivot", "n1", "n2", F.array_except("s1", "s2").alias("added"), F.array_except("s2", "s1").alias("missing"))


SIMILAR = "7 * (size(added) + size(missing)) <= n1 + n2"  # the same as: three quarters of the union are shared


def _near_pivots(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the sets of each signature with its pivot, the one that meets most others in all its signatures.

    Returns (signature, node, pivot), and of each pair (node, pivot) whether it is linked and the rare shingles that
    set it apart.  ``ways`` has those that the node has beyond the pivot, and those that either lacks of the other: of
    ``size`` such shingles the rarest, by which it can be found (``rank`` below ``sought``) or finds others (below
    ``seeks``), and how many more set it apart (``rest``).
    """
    typical = members.groupBy("node").agg(F.sum("c").alias("met"))
    pivots = members.join(typical, "node").groupBy("signature").agg(F.max(F.struct("met", "node")).alias("p"))
    met = stored(members.select("signature", "node").join(pivots.select("signature", F.col("p.node").alias("pivot")), "signature")
                 .filter("node != pivot"), "buckets")
    pairs = _apart(met.select("node", "pivot").distinct(), sets)
    added, missing = F.size("added"), F.size("missing")
    size = added + missing
    # Similar sets lack a quarter of each other's shingles at most.
    quarter = F.floor(F.col("n1") / 4)
    by_added = added > quarter
    # With d shingles apart from the pivot, a similar set that is too far from it shares more than
    # (d + (n2 - n1) / 7) / 2 of them, and with a set that is too far itself, at least (d - (n1 + n2) / 7) / 2.
    sought = size - F.floor((7 * size + F.col("n2") - F.col("n1")) / 14)
    seeks = size + 1 - F.greatest(F.lit(1), F.ceil((7 * size - F.col("n1") - F.col("n2")) / 14))
    linked = F.expr(SIMILAR)
    # What only the pivot has is missing in all others alike and tells none of them apart.
    known = F.filter("missing", lambda x: x >= int(COMMON))

    def way(shingles, size, rest, sought, seeks):
        sought, seeks = sought.cast("int"), F.when(linked, 0).otherwise(seeks).cast("int")
        return F.struct(size.alias("size"), rest.alias("rest"), sought.alias("sought"), seeks.alias("seeks"),
                        F.slice(F.sort_array(shingles), 1, F.greatest(sought, seeks)).alias("apart"))

    ways = F.array(way(F.col("added"), added, missing, quarter + 1, F.when(by_added, quarter + 1).otherwise(0)),
                   way(F.concat("added", known), added + F.size(known), F.lit(0), sought, F.when(by_added, 0).otherwise(seeks)))
    return met, stored(pairs.select("node", "pivot", F.col("n1").alias("n"), linked.alias("linked"), ways.alias("ways")),
                       "near-pivots")


def _linked(sets: DataFrame) -> DataFrame:
    """(node, root) of every set that is similar to another."""
    signed = stored(sets.select("node", "n", "shingles").mapInArrow(_signatures, "signature long, node long"), "signatures")
    common = signed.groupBy("signature").agg(F.count("*").alias("c")).filter("c > 1")
    met, near = _near_pivots(signed.join(common, "signature"), sets)
    links = near.filter("linked").select("node", "pivot")
    roots = components(links)

    def rooted(rows: DataFrame) -> DataFrame:
        return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    # Buckets whose sets are one component are done.
    open_ = rooted(met).groupBy("signature", "pivot").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y")
    around = met.join(open_.select("signature"), "signature", "left_semi").select("node", "pivot").distinct()
    place = F.struct("root", "n", "own", "w.size", "w.rest", F.col("rank").cast("long").alias("rank"))
    traits = stored(
        rooted(near.join(around, ["node", "pivot"], "left_semi").join(sets.select("node", "own"), "node"))
        .select("*", F.posexplode("ways").alias("way", "w")).select("*", F.posexplode("w.apart").alias("rank", "trait"))
        .filter(F.col("trait") >= int(COMMON))
        .select("pivot", "way", "trait", "node", place.alias("a"), F.expr("rank < w.sought").alias("sought"),
                F.expr("rank < w.seeks").alias("seeks")), "traits")
    seeking = traits.filter("seeks").select("pivot", "way", "trait", F.col("node").alias("other"), F.col("a").alias("b"))
    # Two sets differ at least in what only they have, and as much as the rest that sets them apart from the pivot does
    # in number.  They share no more traits than follow the first one they share, which must suffice to make them similar.
    candidates = traits.filter("sought").join(seeking, ["pivot", "way", "trait"]).filter(
        "a.root != b.root AND 7 * (a.own + b.own) <= a.n + b.n AND 7 * (a.size + b.size + abs(a.rest - b.rest) "
        "- 2 * least(a.size - a.rank, b.size - b.rank)) <= a.n + b.n")
    pairs = stored(candidates.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("pivot"))
                   .distinct(), "candidates")
    more = stored(_apart(pairs, sets).filter(SIMILAR).select("node", "pivot"), "links")
    return components(links.union(more)) if more.take(1) else roots


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of docs."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measured = stored(docs.mapInArrow(_measure, "doc_id long, n long, a long, b long, low array<long>"), "shingle-sets")
    classes = stored(measured.filter("n > 0 AND doc_id IS NOT NULL").groupBy("a", "b", "n").agg(
        F.min(F.struct("doc_id", "low")).alias("x")).select("a", "b", "n", "x.low", F.col("x.doc_id").alias("node")),
        "classes")

    samples = classes.select("node", "n", F.explode("low").alias("value"))
    common = samples.groupBy("value").agg(F.count("*").alias("c")).filter("c > 1").select("value")
    crowded = samples.join(common, "value").groupBy("node", "n").agg(F.count("*").alias("c")).filter(
        F.col("c") >= F.least(F.lit(11), F.ceil(0.75 * F.col("n")))).select("node", "n")
    # Stored first, so that Spark knows how few they are and need not shuffle all texts to find theirs.
    chosen = stored(classes.join(crowded, ["node", "n"], "left_semi").select("node", "a"), "chosen")
    sets = stored(docs.join(chosen, F.col("doc_id") == F.col("node")).select("node", "a", "text").mapInArrow(
        _sets, "node long, n long, shingles array<long>"), "sets")

    roots = _linked(stored(_by_rarity(sets), "sets-by-rarity"))
    named = classes.join(roots, "node", "left").select("a", "b", F.coalesce("root", "node").alias("root"))
    return (measured.drop("low").join(named, ["a", "b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay when of each group of near duplicates only the one with the lowest id does.

    Rows without an id belong to no group and all stay.
    """
    alone = similar_groups(docs).filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.filter("doc_id IS NOT NULL").join(alone, "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id"]).union(docs.filter("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return similar_groups(table(spark, folder, "documents"))
