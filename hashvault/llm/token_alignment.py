"""Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B).

Both are given each text with a space in front.  Where tokens of both end at the same byte, a group ends; two tokens
are linked where their bytes overlap.  A pair of ids counts as often as it is linked in all texts, so the pair with
the highest count for an id of B is that id's best partner in A.

The work on tokens is done by Arrow functions.  Texts are cut into stretches that both tokenizers end a token before,
and the distinct stretches of a slice of texts are handled as documents of their own:

* Token lists are flattened; parent indices and a cumulative sum within each list give the byte where a token ends.
* An outer join on (stretch, end) brings together both tokenizers' ends.  Each row of it is one link.
* Links are counted by pair within the slice.  Spark adds up these partial counts over all slices and hands each
  slice the totals of its own pairs, so that no task and no driver needs the whole table of pairs.  The groups, which
  are longer than the text, take no part in that.

Memory is bounded by a slice (``SLICE_BYTES`` of text) or by the longest text.  Defined cases: null and empty texts
have no tokens, and neither have texts that the tokens of A or B don't spell exactly; they add nothing to the counts.  Strings of
special tokens are plain text.  Repeated rows count each time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import stretches, words
from hashvault.llm.scratch import stored, table

SLICE_BYTES = 2 << 20
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
#: What ``count_links`` needs: the slice and the distinct stretches of a row; of the first row in a slice also the
#: number of links of each stretch, their pairs as places in ``counts``, and how often each pair is linked.
LINKS = ("struct<slice: bigint, stretches: array<int>, sizes: array<int>, pairs: array<int>, "
         "counts: array<struct<pair: bigint, n: bigint>>>")


class Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write visible Latin-1 characters as they are, and other bytes from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        entry = self.a.get_vocab(with_added_tokens=False)
        spelled = [b""] * self.a.get_vocab_size()
        for text, i in entry.items():
            spelled[i] = bytes(byte[c] for c in text)
        self.bytes_a = pa.array(spelled, pa.binary())
        self.bytes_b = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.binary())
        self.space = self.b.piece_to_id("▁")

    def _piece(self, i: int) -> bytes:
        text = self.b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if self.b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(self, found: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of all stretches by A and by B; B puts the leading space back itself."""
        a, b = [], []
        for batch in stretches.batches(found):
            a += [x.ids for x in self.a.encode_batch_fast(batch, add_special_tokens=False)]
            b += [x or [self.space] for x in self.b.encode([x[1:] for x in batch], num_threads=1)]
        return pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32()))


def _spelled(ids: pa.ListArray, of_id: pa.Array, found: pa.Array) -> np.ndarray:
    """Whether the tokens of each stretch join to its bytes."""
    parts = pa.ListArray.from_arrays(ids.offsets, of_id.take(ids.flatten()))
    return pc.equal(pc.binary_join(parts, b"").cast(pa.large_binary()), found.cast(pa.large_binary())).to_numpy(
        zero_copy_only=False)


def _ends(ids: pa.ListArray, of_id: pa.Array, name: str) -> pa.Table:
    """Each token with its stretch and the byte where it ends there."""
    flat, parent = ids.flatten(), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.binary_length(of_id.take(flat)).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    return pa.table({"stretch": parent.cast(pa.int64()), "end": pc.subtract(total, before.take(parent)), name: flat})


def _joined(texts: pa.Array, last: np.ndarray, between: str) -> pa.Array:
    """Consecutive texts joined to one, up to each that is the last of its list."""
    offsets = np.append(0, np.flatnonzero(last) + 1)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), between)


def align(found: pa.Array, tokenizers: Tokenizers) -> tuple[np.ndarray, list[np.ndarray], pa.Array, pa.ListArray]:
    """Of each stretch: whether both tokenizers spell it, its numbers of tokens of A and B, groups and links, its
    groups as text, and the pairs of its links."""
    a, b = tokenizers.encode(found)
    good = _spelled(a, tokenizers.bytes_a, found) & _spelled(b, tokenizers.bytes_b, found)
    keep = pa.array(good)  # others may have tokens without bytes, and no document keeps them
    a, b = (pc.if_else(keep, x, pa.scalar([], x.type)) for x in (a, b))
    a, b = _ends(a, tokenizers.bytes_a, "a"), _ends(b, tokenizers.bytes_b, "b")
    links = a.join(b, ["stretch", "end"], join_type="full outer", use_threads=False).combine_chunks().sort_by(
        [("stretch", "ascending"), ("end", "ascending")])
    both = pc.and_(links["a"].is_valid(), links["b"].is_valid()).to_numpy()
    stretch = links["stretch"].to_numpy()
    # Up to the end of a token all links are its own; the ends of a stretch are common, so nothing is filled across.
    id_a, id_b = (pc.fill_null_backward(links[x]).to_numpy().astype(np.int64) for x in "ab")
    group = []
    for side in "ab":  # the ends of one tokenizer in order, with a mark on those that the other one shares
        own = links[side].is_valid().to_numpy()
        group.append(_joined(links[side].drop_null().combine_chunks().cast(pa.string()), both[own], ","))
    per_group = pc.binary_join_element_wise(*group, "|")
    count = lambda x: np.bincount(x, minlength=len(found))
    ends = stretch[both]
    groups = pc.binary_join(_listed(per_group, count(ends)), ";")
    pairs = _listed(pa.array(id_a << 32 | id_b), count(stretch))
    numbers = [count(x) for x in (a["stretch"].to_numpy(), b["stretch"].to_numpy(), ends, stretch)]
    return good, numbers, groups, pairs


def _listed(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _partial_counts(pairs: pa.ListArray, times: np.ndarray) -> pa.StructArray:
    """How often each pair is linked in a slice, each stretch standing there so many times."""
    linked = pa.table({"pair": pairs.flatten(), "n": pa.array(times).take(pc.list_parent_indices(pairs))})
    counted = linked.group_by("pair", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
    return pa.StructArray.from_arrays([counted[c].combine_chunks() for c in ("pair", "n_sum")], ["pair", "n"])


def _first_only(values: pa.Array, rows: int) -> pa.ListArray:
    """A list column of which the first row has all values and the others are null."""
    offsets = pa.array([0, *[len(values)] * rows], pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array([False, *[True] * (rows - 1)]))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """The rows of docs, without their text, with the alignment of their tokens.

    ``groups`` lists ids of A and B as in ``a1,a2|b1;a3|b2,b3``.  n_a, n_b, n_groups and n_links are numbers of
    tokens, groups and links.  ``links`` is for ``count_links``.
    """
    files = Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, part = Tokenizers(*files), TaskContext.get().partitionId() << 32
        for batch in (s for b in batches for s in words.slices(b, "body", SLICE_BYTES)):
            found, index, first = stretches.cut(batch.column("body"))
            good, numbers, groups, pairs = align(found, tokenizers)
            spelled = words.per_row(~good[index], first) == 0
            index, sizes = index[np.repeat(spelled, np.diff(first))], np.diff(first) * spelled
            first, rows = np.append(0, np.cumsum(sizes)), batch.num_rows
            counts = _partial_counts(pairs, np.bincount(index, minlength=len(found)))
            place = pc.index_in(pairs.flatten(), value_set=counts.field("pair"))
            links = pa.StructArray.from_arrays(
                [pa.array([part] * rows), _listed(pa.array(index, pa.int32()), sizes),
                 _first_only(pa.array(numbers[3], pa.int32()), rows), _first_only(place, rows), _first_only(counts, rows)],
                ["slice", "stretches", "sizes", "pairs", "counts"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(words.per_row(x[index], first)) for x in numbers),
                 pc.binary_join(_listed(groups.take(pa.array(index)), sizes), ";"), links], ["row", *NUMBERS, "groups", "links"])
            part += 1

    new = [*NUMBERS, "groups", "links"]
    own = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in new]
    rows = docs.select(F.struct(*own).alias("row"), F.col(text).alias("body"))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(run, f"row {kind}, {', '.join(f'{c} bigint' for c in NUMBERS)}, groups string, links {LINKS}")
    return out.select("row.*", *new)


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows of ``align_tokens`` with counts over all of them instead of ``links``.

    n_best counts the links of an id of B with a best partner, ties included, and count_sum adds up the counts of all
    links.  Drop columns that aren't needed before, as whole rows are stored and shuffled.
    """
    def finish(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        links = docs["links"].combine_chunks()
        sizes, place, index = (links.field(c) for c in ("sizes", "pairs", "stretches"))
        scores = np.zeros((2, len(pairs)), np.int64)
        scores[:, pairs["place"].to_numpy()] = [pairs[c].to_numpy() for c in ("best", "total")]
        stretch = np.append(0, np.cumsum(sizes.flatten().to_numpy()))
        flat, first = index.flatten().to_numpy(), np.append(0, np.cumsum(index.value_lengths().to_numpy()))
        sums = [words.per_row(words.per_row(x[place.flatten().to_numpy()], stretch)[flat], first) for x in scores]
        return pa.table([docs["row"], *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    own = [F.col(f"`{c}`") for c in aligned.columns if c.lower() not in ("links", "n_best", "count_sum")]
    rows = stored(aligned.select(F.struct(*own).alias("row"), "links", F.col("links.slice").alias("slice")), "token-links")
    partial = rows.where("links.counts is not null").select(F.col("slice").alias("of"), F.posexplode("links.counts"))
    partial = partial.select("of", F.col("pos").alias("place"), "col.pair", "col.n")
    totals = partial.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.expr("pair & 4294967295"))
    best = totals.groupBy("b").agg(F.max("total").alias("highest"))
    # One row for each id of B at most, so the vocabulary bounds what is broadcast.
    totals = totals.join(F.broadcast(best), "b").select("pair", "total", F.expr("bigint(total = highest)").alias("best"))
    scored = partial.join(totals, "pair").select("of", "place", "total", "best")
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.groupBy("slice").cogroup(scored.groupBy("of")).applyInArrow(
        finish, f"row {kind}, n_best bigint, count_sum bigint")
    return out.select("row.*", "n_best", "count_sum")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of each document's tokens, groups and links under two public tokenizers, and a digest of its groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, *files).select("doc_id", *NUMBERS, digest.alias("groups_sha256"), "links")
    return count_links(aligned).select("doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256")
