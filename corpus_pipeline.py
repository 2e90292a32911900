"""From raw documents to encoded training text, one stage after another.

Each stage takes (spark, docs, folder), where folder holds the labels and the benchmark, and returns the
documents it keeps; ``run`` writes each result as Parquet and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm import decontaminate, line_dedup, quality_rules, segmentations, similar_sets
from hashvault.llm.scratch import stored, table


def rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    out = line_dedup.drop_boilerplate_lines(docs)
    own = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType)}
    return out.select(*(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_sets.one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with sampled segmentations into SentencePiece ids."""
    return segmentations.encode(docs, segmentations.default_model())


STAGES = [
    ("quality rules", rules),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
