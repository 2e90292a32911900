"""Count the tokens that a SentencePiece model gives for each text, without keeping the tokens.

An Arrow function receives whole texts and returns lengths only.  Texts are cut into stretches at places that no
piece covers; the distinct stretches of a few megabytes are encoded together, in batches of equal bytes, and a
text's count is the sum over its stretches.  A stretch without spaces can be long (a page of Japanese, an encoded
image), so beyond ``LONG`` characters it is cut further, between two characters that stand side by side in no piece.

The model must take texts as they are, apart from the space it puts in front; others are refused.  Defined cases:
null and empty texts have no bytes and no tokens; strings that look like special tokens count as plain text, as the
library treats them; all other columns stay, unless they have the name of a new one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import stretches, words
from hashvault.llm.scratch import table

LONG = 1 << 14


class Counter:
    """Numbers of tokens of whole texts under one model."""

    def __init__(self, model: bytes, long: int = LONG):
        from sentencepiece import SentencePieceProcessor

        self.model, self.long = SentencePieceProcessor(model_proto=model), long
        if self.model.normalize("\ufb01  x ") != "▁\ufb01▁▁x▁" or self.model.is_unknown(self.model.piece_to_id("▁")):
            raise ValueError("the model changes texts before it encodes them")
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        self.known = set("".join(pieces))
        self.beside = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        found, index, first = stretches.cut(texts)
        each = []
        for batch in stretches.batches(pc.utf8_slice_codeunits(found, 1)):  # the model puts the space back
            ids = self.model.encode([x if len(x) <= self.long else "" for x in batch], num_threads=1)
            # A space at the end of a text stands alone; the model gives nothing for the empty rest.
            each += [len(i) or (self.of_parts(x) if x else 1) for x, i in zip(batch, ids)]
        return words.per_row(np.array(each, np.int64)[index], first)

    def of_parts(self, text: str) -> int:
        """Tokens of one long stretch, worked off in parts."""
        mark = "\n"  # takes the model's space in front of every part but the first
        own, fixed = len(self.model.encode(mark)), any(mark in pair for pair in self.beside)
        total, start = 0, 0
        while start < len(text):
            end = start + self.long
            while end < len(text) and (fixed or text[end] not in self.known
                                       or text[end - 1:end + 1].replace(" ", "▁") in self.beside):
                end += 1
            part = text[start:end]
            total += len(self.model.encode(mark + part)) - own if start else len(self.model.encode(part))
            start = end
        return total


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """The rows of docs with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens)."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("long")
    def lengths(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(model)
        for batch in column:
            parts = [counter.lengths(part.column("text"))
                     for part in words.slices(pa.RecordBatch.from_arrays([batch], ["text"]))]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    own = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(*(F.col(f"`{c}`") for c in own), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias(
        "n_bytes"), lengths(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and SentencePiece tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return count_tokens(docs, model).drop("text")
