"""Score texts with an n-gram language model kept as tries of compact levels.

A level holds n-grams as one rising sequence of numbers: (place of the shorter n-gram in the level before) times
the vocabulary plus (place of the word before it).  As in an Elias-Fano code each number is cut in two.  The low bytes
stand in a row; the high part is only a monotone pointer to the first entry that has it.  A lookup follows
the pointer of its key and searches among the entries there.  Each entry carries its probability in 16 bits.

Probabilities use absolute discounting: P(w | context) = max(count - D, 0) / count(context) plus the mass left
over times P(w | shorter context), down to single words with add-one smoothing.  N-grams of two words and more
that occur less than ``min_count`` times are left to the shorter context, with their mass; by default all stay.

Only the level of single words is copied: it is written to the shared folder and fetched by each executor as files
that its processes map together.  Longer n-grams can be as many as the tokens, so they are dealt over parts by the word
before the last, which keeps all that a token needs in one part.  Texts send their tokens there and get sums back.
Words that are too frequent for one part have the pairs that they begin copied like single words, and their longer
n-grams dealt by two words.

Defined cases: a null or empty text is scored as one end; unknown words get the probability of a count of
zero; repeated rows are scored alike; extra columns are ignored; without training text all words are unknown.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import stored, table

DISCOUNT = 0.75
STEP = 4096  # steps of a stored probability per power of ten
END = np.uint64(0x5EED)
SIGN = "CAST(-9223372036854775808 AS BIGINT)"
PART_TOKENS = 2_000_000  # training tokens for each part of the longer n-grams
# Kinds of rows that meet in a part, in the order in which it reads them.
GRAMS, TOKENS, TEXTS = range(3)


def pack(*columns: np.ndarray) -> bytes:
    """Compressed columns of equal length: first bytes of all, then second bytes, as high bytes hardly differ."""
    data = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: pa.Buffer, *kinds: str) -> list[np.ndarray]:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    sizes = [np.dtype(k).itemsize for k in kinds]
    rows = len(data) // sum(sizes)
    parts = np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes)[:-1] * rows)
    return [np.ascontiguousarray(part.reshape(size, rows).T).view(kind).ravel()
            for part, size, kind in zip(parts, sizes, kinds)]


def steps(rising: np.ndarray) -> np.ndarray:
    """Differences from which a cumulative sum gives the rising numbers back."""
    return np.diff(rising, prepend=rising.dtype.type(0))


class Shard:
    """Rising keys of a level with a quantised probability each, and a count if it is needed, in one buffer."""

    def __init__(self, buffer: np.ndarray):
        self.first, self.n, self.bits, self.high = (int(x) for x in buffer[:32].view(np.uint64))
        self.bytes = -(-self.bits // 8)
        sizes = [4 * (self.high + 2), self.n * self.bytes + 8, 2 * self.n]
        pointer, low, chance, count = np.split(buffer[32:], np.cumsum([-s % 8 + s for s in sizes]))
        self.pointer = pointer[:sizes[0]].view(np.uint32)
        self.low = np.ndarray((sizes[1] - 7,), "<u8", low, strides=(1,))
        self.chance, self.count = chance[:sizes[2]].view(np.uint16), count[:4 * self.n].view(np.uint32)

    @staticmethod
    def encode(keys: np.ndarray, chance: np.ndarray, count: np.ndarray | None = None) -> bytes:
        first, n = int(keys[0]), len(keys)
        rest = keys - keys[0]
        spread = max(1, int(rest[-1]) // n)
        bits = min(56, spread.bit_length() + 2)  # about four entries or more for each pointer
        high = (rest >> np.uint64(bits)).astype(np.int64)
        pointer = np.searchsorted(high, np.arange(high[-1] + 2)).astype(np.uint32)
        low = (rest & np.uint64((1 << bits) - 1)).view(np.uint8).reshape(n, 8)[:, :-(-bits // 8)]
        stored_chance = np.clip(np.round(-STEP * np.log10(np.maximum(chance, 1e-15))), 0, 65535).astype(np.uint16)
        parts = [pointer.tobytes(), low.tobytes() + bytes(8), stored_chance.tobytes(),
                 b"" if count is None else np.minimum(count, 2 ** 32 - 1).astype(np.uint32).tobytes()]
        head = np.array([first, n, bits, int(high[-1])], np.uint64).tobytes()
        return head + b"".join(p + bytes(-len(p) % 8) for p in parts)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in this shard, or -1."""
        rest = keys - np.uint64(self.first)
        high = (rest >> np.uint64(self.bits)).astype(np.int64)
        inside = (keys >= np.uint64(self.first)) & (high <= self.high)
        high = np.where(inside, high, 0)
        mask, stored = (np.uint64((1 << n) - 1) for n in (self.bits, 8 * self.bytes))
        want = rest & mask
        low, end = self.pointer[high].astype(np.int64), self.pointer[high + 1].astype(np.int64)
        top = end.copy()
        while (open_ := np.flatnonzero(low < end)).size:
            middle = (low[open_] + end[open_]) >> 1
            less = (self.low[middle * self.bytes] & stored) < want[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            end[open_] = np.where(less, end[open_], middle)
        at = np.minimum(low, self.n - 1)
        return np.where(inside & (low < top) & ((self.low[at * self.bytes] & stored) == want), at, -1)


class Level:
    """All shards of a level, by the names of the files that hold them."""

    def __init__(self, files: list[str]):
        self.files, self.shards = files, None

    def open(self) -> "Level":
        """Map the shards; the first process on an executor unpacks them for all."""
        if self.shards is not None or not self.files:
            self.shards = self.shards or []
            return self
        path = SparkFiles.get(self.files[0]) + ".level"
        if not os.path.exists(path):
            handle, part = tempfile.mkstemp(dir=SparkFiles.getRootDirectory())
            with os.fdopen(handle, "wb") as out:
                for name in self.files:
                    for batch in pq.ParquetFile(SparkFiles.get(name)).iter_batches(1):
                        for blob in batch.column("shard").to_pylist():
                            out.write(np.array([len(blob)], np.uint64).tobytes() + blob)
            os.replace(part, path)
        self.shards, at = [], 0
        data = np.memmap(path, np.uint8, "r") if os.path.getsize(path) else np.zeros(0, np.uint8)
        while at < len(data):
            size = int(data[at:at + 8].view(np.uint64)[0])
            self.shards.append(Shard(data[at + 8:at + 8 + size]))
            at += 8 + size
        self.shards.sort(key=lambda s: s.first)
        self.starts = np.array([s.first for s in self.shards], np.uint64)
        self.offset = np.concatenate([[0], np.cumsum([s.n for s in self.shards])]).astype(np.int64)
        return self

    def counts(self, place: np.ndarray) -> np.ndarray:
        """Count of each place; 0 for places past the last."""
        shard, out = np.searchsorted(self.offset, place, side="right") - 1, np.zeros(len(place), np.int64)
        for s in np.unique(shard[shard < len(self.shards)]):
            own = shard == s
            out[own] = self.shards[s].count[place[own] - self.offset[s]]
        return out

    def find(self, keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the level (or -1), probability (or 0) and count (or 0) of each key that is known."""
        place, chance, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys)), np.zeros(len(keys), np.int64)
        if self.shards:
            shard = np.searchsorted(self.starts, keys, side="right") - 1
            for s in np.unique(shard[known & (shard >= 0)]):
                own = np.flatnonzero(known & (shard == s))
                at = self.shards[s].find(keys[own])
                own, at = own[at >= 0], at[at >= 0]
                place[own] = self.offset[s] + at
                chance[own] = 10.0 ** (self.shards[s].chance[at] / -float(STEP))
                count[own] = self.shards[s].count[at]
        return place, chance, count


class Trie:
    """The level of single words, the pairs that very frequent words begin, and the counted n-grams of all parts.

    ``grams`` is computed whenever texts are scored; it can be cached or stored if that is done often.
    """

    def __init__(self, tokens: int, vocabulary: int, order: int, parts: int, limit: int):
        self.tokens, self.vocabulary, self.order = tokens, vocabulary, order
        self.parts, self.limit, self.min_count = parts, limit, 1
        self.words = self.pairs = self.left = Level([])
        self.grams: DataFrame | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"grams": None}  # tasks meet them in a shuffle

    def key(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return context.astype(np.uint64) * np.uint64(self.vocabulary + 1) + word.astype(np.uint64)

    def base(self, count: np.ndarray) -> np.ndarray:
        return (count + 1) / (self.tokens + self.vocabulary + 1)

    def walk(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Row of every token, its place and count, the places of the words before it, and what pairs say of it."""
        w = words.split(texts, words.LOWER)
        size = np.diff(w.first) + 1
        last = np.cumsum(size) - 1
        hashes = np.full(size.sum(), END, np.uint64)
        is_word = np.ones(len(hashes), bool)
        is_word[last] = False
        hashes[is_word] = w.hash
        kinds, kind = np.unique(hashes, return_inverse=True)
        place, _, count = self.words.open().find(kinds, np.ones(len(kinds), bool))
        word, count = place[kind], count[kind]
        # The context of a first token is the end of the text before it.
        first = last - size + 1
        end, _, ends = self.words.find(np.array([END]), np.ones(1, bool))
        before, times = (np.concatenate([[0], x[:-1]]) for x in (word, count))
        before[first], times[first] = end[0], ends[0]
        older = [before]
        for _ in range(self.order - 2):
            older.append(np.concatenate([[-1], older[-1][:-1]]))
            older[-1][first] = -1
        frequent = times > self.limit
        chance = self.base(count)
        own = np.flatnonzero(frequent)
        found = self.pairs.open().find(self.key(before[own], np.maximum(word[own], 0)), word[own] >= 0)[1]
        at, mass, _ = self.left.open().find(before[own].astype(np.uint64), np.ones(len(own), bool))
        chance[own] = found + np.where(at >= 0, mass, 1.0) * chance[own]
        return np.repeat(np.arange(len(size)), size), {
            "word": word, "older": older, "count": count, "chance": chance, "frequent": frequent}

    def dealt(self, found: dict) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each part its tokens, ordered by key, with their keys and earlier words (0: none)."""
        before, older = found["older"][0], [x + 1 for x in found["older"][1:]]
        second = older[0] if older else np.zeros(len(before), np.int64)
        sent = np.flatnonzero((before >= 0) & (~found["frequent"] | (second > 0)))
        # Numbers that leave out what the part tells are smaller; those of frequent words come after them.
        context = np.where(found["frequent"], self.vocabulary // self.parts + 1 + before, before // self.parts)
        key = self.key(context[sent], np.where(found["word"] >= 0, found["word"], self.vocabulary)[sent])
        part = (before + np.where(found["frequent"], second, 0))[sent] % self.parts
        order = np.argsort(key)
        order = order[np.argsort(part[order].astype(np.uint16 if self.parts < 65536 else np.int64), kind="stable")]
        key, part, sent = key[order], part[order], sent[order]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield int(part[a]), sent[a:b], [key[a:b], *(x[sent[a:b]].astype(np.uint32) for x in older)]


class Part:
    """The levels of one part, from pairs on, and for each the mass that its contexts leave to shorter ones."""

    def __init__(self, trie: Trie, columns: list[np.ndarray], n: np.ndarray, min_count: int):
        self.width, self.levels = np.uint64(trie.vocabulary + 1), []
        gram, context = columns[0], columns[0] // self.width
        for older in [*columns[1:], None]:
            grams, first, own = np.unique(gram, return_index=True, return_inverse=True)
            count = np.bincount(own, n)
            contexts, of = np.unique(context[first], return_inverse=True)
            total, kept = np.bincount(of, count), count >= min_count
            kinds = np.bincount(of[kept], minlength=len(contexts))
            left = 1 - (np.bincount(of[kept], count[kept], len(contexts)) - DISCOUNT * kinds) / total
            if not kept.any():
                break
            self.levels.append([Shard(np.frombuffer(Shard.encode(*x), np.uint8)) for x in (
                (grams[kept], ((count - DISCOUNT) / total[of])[kept]), (contexts[kinds > 0], left[kinds > 0]))])
            if older is None:
                break
            # Rare n-grams come after the kept ones: what they begin is as rare, but counts for its contexts.
            place = np.where(kept, np.cumsum(kept) - 1, kept.sum() + np.cumsum(~kept) - 1)
            gram, context = place[own], (np.cumsum(kinds > 0) - 1)[of][own]
            more = (kinds > 0)[of][own] & (older > 0)
            if not more.any():
                break
            gram, context = (x[more].astype(np.uint64) * self.width + older[more] for x in (gram, context))
            columns, n = [c[more] for c in columns], n[more]

    @staticmethod
    def find(shard: Shard, keys: np.ndarray, otherwise: float) -> tuple[np.ndarray, np.ndarray]:
        """Place (or -1) and probability (or the other value) of each key; equal keys in a row are looked up once."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        at = shard.find(keys[new])
        chance = np.where(at >= 0, 10.0 ** (shard.chance[at] / -float(STEP)), otherwise)
        own = np.cumsum(new) - 1
        return at[own], chance[own]

    def chances(self, columns: list[np.ndarray], shorter: np.ndarray, pairs_known: np.ndarray) -> np.ndarray:
        """Probability of each token, given that from single words, or from pairs where these are known."""
        out = shorter.copy()
        gram, context, own = columns[0], columns[0] // self.width, np.arange(len(out))
        for level, ((grams, left), older) in enumerate(zip(self.levels, [*columns[1:], None])):
            (at, found), (mass, rest) = self.find(grams, gram, 0.0), self.find(left, context, 1.0)
            new = found + rest * out[own]
            out[own] = np.where(pairs_known[own], out[own], new) if level == 0 else new
            if older is None:
                break
            # A context that was found goes on, also where the word after it was never seen.
            more = (mass >= 0) & (older[own] > 0)
            own, at, mass = own[more], at[more], mass[more]
            at = np.where(at >= 0, at, grams.n)
            gram, context = (x.astype(np.uint64) * self.width + older[own] for x in (at, mass))
        return out


def _counts(of, most: int = 2_000_000):
    """Counts of the keys that ``of`` finds in each slice, added up over slices while they fit in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: list[np.ndarray]) -> pa.RecordBatch:
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array((key ^ np.uint64(1 << 63)).view(np.int64)), pa.array(n)], ["key", "n"])

        held = []
        for batch in (part for b in batches for part in words.slices(b)):
            held.append(of(batch.column("text")))
            if sum(map(len, held)) > most:
                yield rows(held)
                held = []
        yield rows(held)

    return run


def _level(rows: DataFrame, chance, label: str) -> Level:
    """Encode (key, n, kinds) rows, sorted by ranges; ``chance`` gives the probability of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        for part in pa.Table.from_batches(held).combine_chunks().to_batches(4_000_000) if held else []:
            key = part.column("key").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
            n, kinds = part.column("n").to_numpy(), part.column("kinds").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([Shard.encode(key, chance(key, n, kinds), n)], pa.large_binary())
                                              .cast(pa.binary())], ["shard"])

    shards = stored(rows.repartitionByRange("key").sortWithinPartitions("key").select("key", "n", "kinds").mapInArrow(
        run, "shard binary"), label)
    files = shards.inputFiles()
    for file in files:
        rows.sparkSession.sparkContext.addFile(file)
    return Level([os.path.basename(f) for f in files])


def train(docs: DataFrame, order: int = 3, min_count: int = 1) -> Trie:
    """A model of all n-grams of the texts up to the given order."""
    docs = docs.select("text")

    def tokens(texts: pa.Array) -> np.ndarray:
        return np.concatenate([words.split(texts, words.LOWER).hash, np.full(len(texts), END, np.uint64)])

    def count(of) -> DataFrame:
        return docs.mapInArrow(_counts(of), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))

    one = stored(count(tokens).withColumn("kinds", F.lit(1).cast("long")), "words")
    total, kinds, most = one.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, total // PART_TOKENS + 1)
    trie = Trie(total, kinds, order, parts, PART_TOKENS)
    trie.words = _level(one, lambda key, n, kinds: trie.base(n), "words-level")
    if order > 1 and most > trie.limit:
        def pairs(texts: pa.Array) -> np.ndarray:
            found = trie.walk(texts)[1]
            return trie.key(found["older"][0][found["frequent"]], found["word"][found["frequent"]])

        counted = stored(count(pairs), "pairs")
        context = _context(trie.vocabulary + 1)
        left = counted.groupBy(context.alias("key")).agg(
            F.sum("n").alias("total"), F.sum(F.when(F.col("n") >= min_count, F.col("n"))).alias("n"),
            F.count_if(F.col("n") >= min_count).alias("kinds")).filter("kinds > 0")
        kept = counted.filter(F.col("n") >= min_count).withColumn("context", context).join(
            F.broadcast(left.select(F.col("key").alias("context"), F.col("total").alias("kinds"))), "context")
        trie.pairs, trie.left = (
            _level(kept, lambda key, n, total: (n - DISCOUNT) / total, "pairs-level"),
            _level(left.withColumn("kinds", (F.col("n") - DISCOUNT * F.col("kinds")) / F.col("total")),
                   lambda key, n, used: 1 - used, "pairs-left"))
    if order > 1:
        trie.grams = docs.mapInArrow(_dealt_counts(trie), "part int, data binary")
        trie.min_count = min_count
    return trie


def _added(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the columns, ordered by the first, with their counts added up."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(np.concatenate([[True], new]))
    return [c[first] for c in columns], np.add.reduceat(n[order], first)


def _dealt_counts(trie: Trie, most: int = 2_000_000):
    """Counts of the longest n-grams for each part, added up over slices of about ``most`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
            for part, found in held.items():
                columns = [np.concatenate(c) for c in zip(*found)]
                (key, *older), n = _added(columns, np.ones(len(columns[0]), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
                    [pack(steps(key), *older, n.astype(np.uint32))])], ["part", "data"])

        held, size = {}, 0
        for batch in (part for b in batches for part in words.slices(b)):
            for part, own, columns in trie.dealt(trie.walk(batch.column("text"))[1]):
                held.setdefault(part, []).append(columns)
                size += len(own)
            if size > most:
                yield from rows(held)
                held, size = {}, 0
        yield from rows(held)

    return run


def _context(width: int) -> Column:
    """The context's place in a key; both are stored with the sign bit flipped, so that they sort as unsigned."""
    return F.expr(f"(key ^ {SIGN}) DIV {width}L ^ {SIGN}")


def score(docs: DataFrame, trie: Trie, keep: list[str]) -> DataFrame:
    """The named columns of docs with token counts, base_score and score (log10 probabilities of the text).

    Each slice of texts sends its tokens to the parts of the longer n-grams, and gets a sum for each text back.
    """
    names = [*keep, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    result = docs.select(*keep, *(F.lit(0).cast("long").alias(c) for c in names[-5:-2]),
                         *(F.lit(0.0).alias(c) for c in names[-2:]))
    sent = result.select(*(F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(names)), *(
        F.lit(None).cast(kind).alias(c) for c, kind in
        {"part": "int", "kind": "int", "slice": "long", "row": "int", "data": "binary"}.items()))
    for schema in (result.schema, sent.schema):
        for field in schema:
            field.nullable = True
    columns = [f.name for f in sent.schema]

    def rows(like: pa.Schema, **values) -> pa.RecordBatch:
        """Rows with the given columns; the others are null."""
        size = len(values["part"])
        return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(size, f.type)
                                           for f in like], schema=like)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in (part for b in batches for part in words.slices(b)):
            row, found = trie.walk(batch.column("text"))
            add = lambda x: np.bincount(row, weights=x, minlength=batch.num_rows)
            parts = list(trie.dealt(found)) if trie.order > 1 else []
            here = np.log10(found["chance"])
            for _, own, _ in parts:
                here[own] = 0
            counts = [add(np.ones(len(row))), add(found["count"] > 0), np.full(batch.num_rows, trie.tokens)]
            texts = [*(batch.column(c) for c in keep), *(pa.array(x.astype(np.int64)) for x in counts),
                     pa.array(add(np.log10(trie.base(found["count"])))), pa.array(add(here))]
            place = [np.full(batch.num_rows, number % trie.parts, np.int32), np.full(batch.num_rows, TEXTS, np.int32),
                     np.full(batch.num_rows, number), np.arange(batch.num_rows, dtype=np.int32)]
            out = pa.RecordBatch.from_arrays([*texts, *map(pa.array, place), pa.nulls(batch.num_rows, pa.binary())], columns)
            yield out
            known = np.where(found["frequent"], found["chance"], 0).astype(np.float32)
            for part, own, (key, *older) in parts:
                data = pack(steps(key), *older, row[own].astype(np.uint32), known[own])
                yield rows(out.schema, part=[part], kind=[TOKENS], slice=[number], data=[data])
            number += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        older = ["u4"] * (trie.order - 2)
        part, held, levels, tokens = None, [], None, []
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            yield batch.filter(pa.array(kinds == TEXTS))
            for i in np.flatnonzero(kinds != TEXTS):
                if (of := batch.column("part")[i].as_py()) != part:
                    yield from sums(part, levels, tokens, batch.schema)
                    part, held, levels, tokens = of, [], None, []
                data = batch.column("data")[i].as_buffer()
                if kinds[i] == GRAMS:
                    key, *columns, n = unpack(data, "u8", *older, "u4")
                    held.append(([np.cumsum(key, dtype=np.uint64), *columns], n.astype(np.int64)))
                    if sum(len(n) for _, n in held[1:]) > max(PART_TOKENS, len(held[0][1])):
                        held = [merged(held)]
                    continue
                if held:
                    levels, held = Part(trie, *merged(held), trie.min_count), []
                key, *columns = unpack(data, "u8", *older, "u4", "f4")
                tokens.append((batch.column("slice")[i].as_py(), [np.cumsum(key, dtype=np.uint64), *columns]))
                if sum(len(columns[0]) for _, columns in tokens) > PART_TOKENS // 4:
                    yield from sums(part, levels, tokens, batch.schema)
                    tokens = []
        if tokens:
            yield from sums(part, levels, tokens, batch.schema)

    def sums(part: int, levels: Part | None, tokens: list, like: pa.Schema) -> Iterator[pa.RecordBatch]:
        """For each slice the sums of its texts; tokens of several slices are looked up together, in order."""
        if not tokens:
            return
        key, *columns, known = (np.concatenate(c) for c in zip(*(c for _, c in tokens)))
        order = np.argsort(key, kind="stable")
        key, known, columns = key[order], known[order], [c[order] for c in columns[:-1]]
        word = (key % np.uint64(trie.vocabulary + 1)).astype(np.int64)
        chance = np.where(known > 0, known, trie.base(trie.words.open().counts(word)))
        if levels:
            chance = levels.chances([key, *columns], chance, known > 0)
        found, at = np.empty(len(order)), 0
        found[order] = np.log10(chance)
        for number, (*_, row, _) in tokens:
            total = np.bincount(row, found[at:at + len(row)])
            at += len(row)
            texts = np.flatnonzero(total)
            data = pack(steps(texts.astype(np.uint32)), total[texts])
            yield rows(like, part=[part], kind=[TOKENS], slice=[number], data=[data])

    def merged(held: list) -> tuple[list[np.ndarray], np.ndarray]:
        return _added([np.concatenate(c) for c in zip(*(c for c, _ in held))], np.concatenate([n for _, n in held]))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, got = None, np.zeros(0)
        for batch in batches:
            of, kinds = batch.column("slice").to_numpy(), batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero((np.diff(of) != 0) | (np.diff(kinds) != 0)) + 1), len(of)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if of[a] != number:
                    number, got = of[a], np.zeros(0)
                if kinds[a] == TOKENS:
                    for data in batch.column("data")[a:b]:
                        row, found = unpack(data.as_buffer(), "u4", "f8")
                        row = np.cumsum(row, dtype=np.int64)
                        got = np.concatenate([got, np.zeros(max(0, int(row.max(initial=-1)) + 1 - len(got)))])
                        got[row] += found
                    continue
                texts = batch.slice(a, b - a)
                row = texts.column("row").to_numpy()
                got = np.concatenate([got, np.zeros(max(0, int(row.max()) + 1 - len(got)))])
                yield pa.RecordBatch.from_arrays([*texts.columns[:len(names) - 1], pa.array(
                    texts.column(len(names) - 1).to_numpy() + got[row])], names)

    asked = docs.select(*keep, "text").mapInArrow(ask, sent.schema)
    if trie.grams is not None:
        grams = trie.grams.withColumn("kind", F.lit(GRAMS))
        grams = grams.select(*(F.col(f.name) if f.name in grams.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in sent.schema))
        met = grams.union(asked).repartitionById(trie.parts, "part").sortWithinPartitions("part", "kind")
        asked = met.mapInArrow(answer, sent.schema).repartition("slice").sortWithinPartitions("slice", "kind")
    return asked.mapInArrow(total, result.schema)


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score(docs, train(docs.filter("NOT held_out")), ["doc_id", "held_out"])
