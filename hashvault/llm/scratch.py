"""Intermediate tables in the shared checkpoint folder, so a lost executor costs only its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hashvault.sources.tables import new_store_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of df, written once as Parquet and read back; later uses don't run df again.

    Spark deletes shuffle files when the driver's JVM finds that nothing refers to them any more, which can
    take half an hour.  Operators of many steps ask for that here, so that disks hold one step's files.
    """
    path = new_store_root(df.sparkSession, label)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
