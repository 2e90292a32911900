"""Encode texts to SentencePiece ids in several sampled ways, and decode them again.

The pieces that match a text form a lattice; every path through it decodes to the text.  A path's
probability is the product of its pieces' probabilities (Zipf's law over the vocabulary's ranks, flattened
by ``smoothing``), normalised over the lattice.  The k segmentations of a text are a sample without
replacement by the Gumbel top-k trick:

* The first is a plain sample and takes the largest perturbed score of all paths.
* The other paths fall into regions: the same up to some stretch, and different there.  A region's mass is
  known exactly, so its best perturbed score can be drawn before any of its paths is looked at.
* As in an A* search, the region with the best score is opened next: it yields the next segmentation and is
  divided in turn.  The scores come in falling order, and no segmentation can come twice.

Each segmentation carries its log-probability and its inclusion probability given the best score left over,
by which a weighted sum over the sample estimates a sum over all segmentations.  All random numbers are
hashes of the row's key, so a rerun of a lost task gives the same result.

Stretches end before a space and around a line feed, which no piece spans; they can be of any length, as in
texts without spaces.  Characters without a piece are spelled in byte pieces.  Defined cases: a null or empty text has no pieces and no
segmentation; a text with fewer than k segmentations gets all it has; repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import words
from hashvault.llm.scratch import table

SLICE_BYTES = 3 << 19  # a lattice takes many times the memory of its text
SAMPLES = ("array<struct<pieces: array<int>, log_probability: double, score: double, "
           "inclusion: double>>")


class Vocabulary:
    """Pieces as bytes (with real spaces), their probabilities and a hash table over their contents."""

    def __init__(self, model_file: str, smoothing: float = 0.5):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.pieces, single = [], {}
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            if model.is_control(i) or model.is_unknown(i):
                self.pieces.append(b"")
            elif model.is_byte(i):
                self.pieces.append(bytes([int(text[3:5], 16)]))
                single[self.pieces[-1]] = i
            else:
                self.pieces.append(text.replace("▁", " ").encode())
        spelled = {p: i for i, p in enumerate(self.pieces) if p and i not in single.values()}
        usable = {**{p: i for p, i in single.items() if p not in spelled}, **spelled}
        self.longest = max(map(len, usable))
        # Ids follow the rank of a piece; byte pieces count as the rarest.
        rank = np.array([len(self.pieces) if i in single.values() else i for i in usable.values()], float)
        weight = (1 / (rank + 2.7)) ** smoothing
        # Beginnings of pieces are entries without weight; a search ends where the text has left them all.
        begun = sorted({p[:n] for p in usable for n in range(1, len(p))} - usable.keys())
        self.id = np.array([*usable.values(), *[-1] * (len(begun) + 1)], np.int32)
        self.weight = np.concatenate([weight / weight.sum(), np.zeros(len(begun) + 1)])
        self.key = np.array([*map(self._key, usable), *map(self._key, begun), 0], np.uint64)
        self.none = len(self.id) - 1
        self.tables = []
        left = np.arange(self.none)
        while len(left):  # whatever finds its slot taken goes to a further, smaller table
            bits = 20 - 3 * min(len(self.tables), 3)
            slots = np.full(1 << bits, self.none, np.int32)
            at = self._slot(self.key[left], bits, len(self.tables))
            slots[at] = left
            self.tables.append((bits, slots))
            left = left[slots[at] != left]

    @staticmethod
    def _key(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = ((h + b + 1) * int(words.MIX)) % 2 ** 64
        return h

    @staticmethod
    def _slot(key: np.ndarray, bits: int, level: int) -> np.ndarray:
        return ((key ^ (key >> np.uint64(31 - level))) * words.MIX2 >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, key: np.ndarray) -> np.ndarray:
        """Index of the piece with this key, or of the last, empty entry."""
        found = np.full(len(key), self.none, np.int32)
        for level, (bits, slots) in enumerate(self.tables):
            at = slots[self._slot(key, bits, level)]
            found = np.where(self.key[at] == key, at, found)
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the space that encoding puts in front is taken off."""
        return b"".join(self.pieces[i] for i in ids)[1:].decode(errors="replace")


class Lattice:
    """The pieces that match at each byte of many stretches, with the chance that a path there goes on with them.

    Each byte of a stretch is a node, and so is its end.  A match is a way from one node to a later one; the ways
    of a node stand in a row.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.end = np.cumsum(length + 1) - 1
        self.begin = self.end - length
        at, node = words.ragged(start, length), words.ragged(self.begin, length)
        left = np.repeat(self.end, length) - node
        key, found = np.zeros(len(at), np.uint64), []
        for m in range(1, vocabulary.longest + 1):
            key = (key + data[at] + np.uint64(1)) * words.MIX
            entry = vocabulary.find(key)
            hit = vocabulary.id[entry] >= 0
            found.append((node[hit], node[hit] + m, entry[hit], left[hit]))
            more = np.flatnonzero((entry != vocabulary.none) & (left > m))
            at, node, left, key = at[more] + 1, node[more], left[more], key[more]
        source, target, entry, left = map(np.concatenate, zip(*found))
        order = np.argsort(source, kind="stable")
        source, self.target, entry, left = source[order], target[order], entry[order], left[order]
        self.piece = vocabulary.id[entry]
        nodes = int(self.end[-1]) + 1 if len(length) else 0
        self.first = np.concatenate([[0], np.cumsum(np.bincount(source, minlength=nodes))])
        self.log = np.log(vocabulary.weight[entry])
        self._normalise(source, left, nodes)
        self.reach = np.exp(self.log)
        self.cumulated = np.concatenate([[0.0], np.cumsum(self.reach)])

    def _normalise(self, source: np.ndarray, left: np.ndarray, nodes: int) -> None:
        """Turn weights into chances: masses of all paths are added up from the ends on, as logarithms."""
        mass = np.zeros(nodes)
        order = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        node, target, log = source[order], self.target[order], self.log[order]
        new = np.flatnonzero(np.diff(node, prepend=-1))  # first way of each node
        size = np.diff(np.append(new, len(node)))
        edges = np.concatenate([[0], np.cumsum(np.bincount(left[order][new]))]) if len(new) else []
        for a, b in zip(edges[:-1], edges[1:]):
            if a < b:
                low, high = new[a], new[b - 1] + size[b - 1]
                way = log[low:high] + mass[target[low:high]]
                top = np.maximum.reduceat(way, new[a:b] - low)
                total = np.add.reduceat(np.exp(way - np.repeat(top, size[a:b])), new[a:b] - low)
                mass[node[new[a:b]]] = top + np.log(total)
        self.log += mass[self.target] - mass[source]

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """A way from each node, by uniform random numbers."""
        low, way = self.first[node], self.first[node + 1] - 1
        point = self.cumulated[low] + chance
        back = np.flatnonzero((self.cumulated[way] > point) & (way > low))
        while len(back):  # the longest piece is last, and the likeliest
            way[back] -= 1
            back = back[(self.cumulated[way[back]] > point[back]) & (way[back] > low[back])]
        return way

    def paths(self, i: int) -> list[int]:
        """Number of paths from each byte of stretch i to its end, a very large one cut off."""
        begin, end = int(self.begin[i]), int(self.end[i])
        out = [1] * (end - begin + 1)
        for at in reversed(range(begin, end)):
            ways = self.target[self.first[at]:self.first[at + 1]].tolist()
            out[at - begin] = min(sum(out[t - begin] for t in ways), 1 << 60)
        return out

    def other(self, i: int, taken: list[list[int]], chance) -> tuple[list[int], float]:
        """A path of stretch i that isn't one of those taken, and its log-probability."""
        begin, at, end = int(self.begin[i]), int(self.begin[i]), int(self.end[i])
        known = [(path, self.logs(i, path)) for path in taken]  # those that begin like the new path
        path, log, paths = [], 0.0, None
        while at < end:
            low, high, ways = int(self.first[at]), int(self.first[at + 1]), []
            for way, piece, share, target in zip(range(low, high), self.piece[low:high].tolist(),
                                                 self.reach[low:high].tolist(), self.target[low:high].tolist()):
                used = [math.exp(logs[len(path)]) for q, logs in known if q[len(path)] == piece]
                rest = share - sum(used)
                if used and rest < 1e-9 * share:  # nothing may be left but rounding
                    paths = paths or self.paths(i)
                    rest = max(rest, 1e-12 * share) if len(used) < paths[target - begin] else 0.0
                if rest > 0:
                    ways.append((rest, piece, way, target))
            left = chance() * sum(w[0] for w in ways)
            for weight, piece, way, at in ways:
                left -= weight
                if left <= 0:
                    break
            known = [x for x in known if x[0][len(path)] == piece]
            path.append(piece)
            log += float(self.log[way])
        return path, log

    def logs(self, i: int, path: list[int]) -> list[float]:
        """Log-probability of the rest of a path of stretch i, from each of its pieces on."""
        at, out = int(self.begin[i]), []
        for piece in path:
            low = int(self.first[at])
            way = low + self.piece[low:int(self.first[at + 1])].tolist().index(piece)
            out.append(float(self.log[way]))
            at = int(self.target[way])
        return list(accumulate(reversed(out)))[::-1]


def _stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, start and length of their stretches, and the first stretch of each row."""
    data, offsets = words.buffers(texts)
    space, feed = data == 0x20, data == 0x0A
    new = feed.copy()
    new[1:] |= (space[1:] & ~space[:-1]) | feed[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(new)
    return data, start, np.diff(np.append(start, len(data))), np.searchsorted(start, offsets)


class Sampler:
    """Independent samples of every stretch of a slice of texts."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray):
        data, start, length, self.first = _stretches(texts)
        row = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        place = np.arange(len(start)) - self.first[row]
        self.seed = words.mix(words.mix(keys[row]) + place.astype(np.uint64) * words.MIX2)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        _, one, self.kind = np.unique(words.hash_stretches(padded, start, length), return_index=True,
                                      return_inverse=True)
        self.lattice = Lattice(vocabulary, data, start[one], length[one])

    def draw(self, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all stretches in order, the first piece of each stretch, and each one's log-probability."""
        n, lattice = len(self.kind), self.lattice
        count, logs, steps = np.zeros(n, np.int64), np.zeros(n), []
        tokens, at, end, step = np.arange(n), lattice.begin[self.kind], lattice.end[self.kind], 0
        while len(tokens):
            way = lattice.draw(at, uniform(self.seed[tokens] + np.uint64((turn << 32) + step)))
            steps.append((tokens, lattice.piece[way]))
            logs[tokens] += lattice.log[way]
            count[tokens] += 1
            at = lattice.target[way]
            more = np.flatnonzero(at < end)
            tokens, at, end, step = tokens[more], at[more], end[more], step + 1
        begin = np.concatenate([[0], np.cumsum(count)])
        pieces = np.zeros(begin[-1], np.int32)
        for step, (tokens, piece) in enumerate(steps):
            pieces[begin[tokens] + step] = piece
        return pieces, begin, logs


def uniform(seed: np.ndarray) -> np.ndarray:
    return ((words.mix(words.mix(seed)) >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53


def _chances(key: int) -> Iterator[float]:
    """One uniform number after the other, as plain Python numbers: an array of one costs far more."""
    mask, factor = 2 ** 64 - 1, int(words.MIX)
    while True:
        key = (key + factor) & mask
        h = key
        for _ in range(2):
            h = (h ^ h >> 32) * factor & mask
            h ^= h >> 29
        yield ((h >> 11) + 0.5) / 2.0 ** 53


def _rest(logs: np.ndarray | float) -> np.ndarray:
    """log(1 - exp(x)), minus infinity where nothing is left."""
    with np.errstate(divide="ignore"):
        return np.log(-np.expm1(np.minimum(logs, 0.0)))


def _without_replacement(sampler: Sampler, draws: list, row: int, key: np.uint64) -> list[tuple]:
    """The segmentations of one row, best perturbed score first."""
    a, b = sampler.first[row], sampler.first[row + 1]
    if a == b:
        return []
    chance = _chances(int(key)).__next__

    def top(mass: np.ndarray, bound: float, salt: int) -> np.ndarray:
        """Largest perturbed score in regions of the given log-mass, known to be at most bound."""
        seeds = words.mix(key + np.uint64(salt + 7)) + np.arange(len(mass), dtype=np.uint64)
        return -np.logaddexp(-bound, np.log(-np.log(uniform(seeds))) - mass)

    out, queue = [], []

    def add(pieces: np.ndarray, sizes: np.ndarray, logs: np.ndarray, since: int, score: float, taken: list,
            used: float) -> None:
        """Take a segmentation and queue the best regions around it, from stretch ``since`` on."""
        before = np.cumsum(logs) - logs
        mass = before[since:] + _rest(logs[since:])
        if taken:  # the stretch where this one left its region has fewer paths left
            kind, left = sampler.kind[a + since], 1 - used - np.exp(logs[since])
            if left < 1e-9:
                more = sampler.lattice.paths(kind)[0] > len(taken) + 1
                left = max(left, 1e-15) if more else 0.0
            mass[0] = before[since] + np.log(left) if left else -np.inf
        scores = top(mass, score, len(out))
        need = len(draws) - len(out)  # regions that can still be opened or set the last score
        best = np.argpartition(-scores, need)[:need] if len(scores) > need else range(len(scores))
        for j in best:
            if np.isfinite(scores[j]):
                own = (taken, used) if j == 0 else ([], 0.0)
                heapq.heappush(queue, (-scores[j], len(out), since + int(j), pieces, sizes, logs, *own))
        out.append((pieces, float(logs.sum()), score))

    def drawn(draw: tuple, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces, begin, logs = draw
        return pieces[begin[low]:begin[b]], np.diff(begin[low:b + 1]), logs[low:b]

    add(*drawn(draws[0], a), 0, -float(np.log(-np.log(chance()))), [], 0.0)
    for draw in draws[1:]:
        if not queue:
            break
        score, _, j, pieces, sizes, logs, taken, used = heapq.heappop(queue)
        kind, at = sampler.kind[a + j], int(sizes[:j].sum())
        taken, used = [*taken, pieces[at:at + sizes[j]].tolist()], used + float(np.exp(logs[j]))
        path, log = sampler.lattice.other(kind, taken, chance)
        rest = drawn(draw, a + j + 1)
        add(np.concatenate([pieces[:at], np.array(path, np.int32), rest[0]]),
            np.concatenate([sizes[:j], [len(path)], rest[1]]), np.concatenate([logs[:j], [log], rest[2]]), j, -score,
            taken, used)
    left = -queue[0][0] if queue else -np.inf
    return [(p, log, score, float(-np.expm1(-np.exp(min(log - left, 50.0))))) for p, log, score in out]


def encode(docs: DataFrame, model_file: str, k: int = 2, smoothing: float = 0.5, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The rows of docs with their k sampled segmentations in a column ``segmentations``."""
    vocabulary = Vocabulary(model_file, smoothing)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in words.slices(b, "body", SLICE_BYTES)):
            body = pc.fill_null(batch.column("body"), "")
            body = pc.if_else(pc.equal(body, ""), "", pc.binary_join_element_wise(" ", body, ""))
            keys = batch.column("seed").to_numpy().view(np.uint64)
            sampler = Sampler(vocabulary, body, keys)
            draws = [sampler.draw(turn) for turn in range(k)]
            with np.errstate(over="ignore"):
                rows = [_without_replacement(sampler, draws, r, key) for r, key in enumerate(words.mix(keys))]
            flat = [x for row in rows for x in row]
            pieces = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(x[0]) for x in flat])]), pa.int32()),
                pa.array(np.concatenate([x[0] for x in flat]) if flat else [], pa.int32()))
            samples = pa.StructArray.from_arrays(
                [pieces, *(pa.array([x[i] for x in flat], pa.float64()) for i in (1, 2, 3))],
                ["pieces", "log_probability", "score", "inclusion"])
            listed = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(x) for x in rows])]), pa.int32()), samples)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("body"), listed],
                                             ["row", "body", "segmentations"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("body"),
                       F.xxhash64(key).alias("seed"))
    schema = rows.select("row", "body", F.lit(None).cast(SAMPLES).alias("segmentations")).schema
    out = rows.mapInArrow(run, schema)
    own = [c for c in docs.columns if c != "segmentations"]
    return out.select(*(F.col("body" if c == text else f"row.`{c}`").alias(c) for c in own), "segmentations")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document with their scores."""
    return encode(table(spark, folder, "documents").select("doc_id", "text"), default_model()).drop("text")
