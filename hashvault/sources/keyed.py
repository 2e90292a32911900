"""Upserts that rewrite only the part of a table that their keys fall in.

The table is a Parquet folder partitioned by a hash of its key.  A merge reads and replaces the partitions of its source's
keys with Spark's dynamic partition overwrite; all other files stay as they are.

Partitions are replaced one after the other when Spark commits the write.  A merge that stopped there is completed by running
it again, as an upsert of the same rows twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.sources.tables import merge_frames

PART = "key_part"


class KeyedTable:
    """A table of unique keys; ``parts`` must stay the same for as long as the table exists."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str, parts: int = 64):
        self.spark, self.path, self.parts = spark, path, parts
        self.key = [key] if isinstance(key, str) else list(key)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PART, F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int"))

    def _write(self, df: DataFrame, mode: str) -> None:
        # Dealt by partition and key, so that one partition can be written by several tasks but not by all of them.
        spread = F.pmod(F.xxhash64(F.lit(1), *self.key), F.lit(4))
        (df.repartition(PART, spread).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def create(self, df: DataFrame) -> DataFrame:
        self._write(self._placed(df), "errorifexists")
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(PART)

    def merge(self, source: DataFrame, update_columns: Sequence[str] | None = None) -> DataFrame:
        """Upsert ``source``, which is computed once; see :func:`hashvault.sources.tables.merge_frames`."""
        source = self._placed(source).persist()
        try:
            touched = [r[0] for r in source.select(PART).distinct().collect()]  # at most ``parts`` numbers
            stored = self.spark.read.parquet(self.path).filter(F.col(PART).isin(touched))
            self._write(merge_frames(stored, source, [*self.key, PART], update_columns), "overwrite")
        finally:
            source.unpersist()
        return self.read()
