"""Landing tables of the order-management source and the operations that fill them.

Every landing row carries ``load_date``, the day it arrived; a key recurs each
time the source delivers it again.  Reads use the declared schemas below and
refuse a file whose schema differs, so a bad delivery fails loudly instead of
being coerced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashvault.operators.common import latest_per_key, union_all

_DEC = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields] + [T.StructField("load_date", T.DateType())])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

# Declared column names and types of the eight landing tables, in file order.
LANDING_SCHEMAS: dict[str, T.StructType] = {
    "src_region": _schema(("r_regionkey", I), ("r_name", S), ("r_comment", S)),
    "src_nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I), ("n_comment", S)),
    "src_customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_address", S), ("c_nationkey", I), ("c_phone", S),
        ("c_acctbal", _DEC), ("c_mktsegment", S), ("c_comment", S),
    ),
    "src_supplier": _schema(
        ("s_suppkey", L), ("s_name", S), ("s_address", S), ("s_nationkey", I), ("s_phone", S),
        ("s_acctbal", _DEC), ("s_comment", S),
    ),
    "src_part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_mfgr", S), ("p_brand", S), ("p_type", S), ("p_size", I),
        ("p_container", S), ("p_retailprice", _DEC), ("p_comment", S),
    ),
    "src_partsupp": _schema(
        ("ps_partkey", L), ("ps_suppkey", L), ("ps_availqty", I), ("ps_supplycost", _DEC), ("ps_comment", S),
    ),
    "src_orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", _DEC),
        ("o_orderdate", D), ("o_orderpriority", S), ("o_clerk", S), ("o_shippriority", I), ("o_comment", S),
    ),
    "src_lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", _DEC),
        ("l_extendedprice", _DEC), ("l_discount", _DEC), ("l_tax", _DEC), ("l_returnflag", S),
        ("l_linestatus", S), ("l_shipdate", D), ("l_commitdate", D), ("l_receiptdate", D),
        ("l_shipinstruct", S), ("l_shipmode", S), ("l_comment", S),
    ),
}

LANDING_TABLES: tuple[str, ...] = tuple(LANDING_SCHEMAS)


class SchemaMismatch(ValueError):
    """A landing file whose columns or types differ from the declared schema."""


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d


def read_landing(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one landing table from ``path`` (a parquet file or folder).

    With ``check`` the file's own schema must equal the declared one; a
    mismatch raises :class:`SchemaMismatch`.  The declared schema is then
    applied to the scan, so column pruning and filters reach the parquet reader.
    """
    declared = LANDING_SCHEMAS[name]
    if check:
        found = spark.read.parquet(path).schema
        if not _same_shape(found, declared):
            raise SchemaMismatch(f"{name}: found {found.simpleString()}, declared {declared.simpleString()}")
    return spark.read.schema(declared).parquet(path)


class Landing:
    """The eight landing tables found in one folder as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, check: bool = True,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else folder
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_landing(self.spark, self.path(name), name, self.check)
        return self._frames[name]

    def up_to(self, last_load: dt.date | str) -> Landing:
        """The landing tables as they stood after the load of ``last_load``."""
        d = F.lit(last_load).cast("date")
        return Landing(self.spark, self.folder, self.check,
                       {n: self[n].filter(F.col("load_date") <= d) for n in LANDING_TABLES})


# -- validating landing run ---------------------------------------------------

def land_source_files(spark: SparkSession, folder: str, store, tables: Sequence[str] = LANDING_TABLES) -> DataFrame:
    """Read, validate and store the landing tables; return per-(table, load date) counts.

    A row is rejected when its first column or ``load_date`` is NULL; rejected
    rows go to the ``quarantine`` table with their table name and the row as
    JSON.  Accepted rows are stored partitioned by ``load_date`` as
    ``landed_<table>``.  Every write replaces the previous generation, so a
    rerun on the same input stores nothing twice.
    """
    counts = []
    rejects = []
    for name in tables:
        df = read_landing(spark, f"{folder.rstrip('/')}/{name}.parquet", name, check=True)
        first = LANDING_SCHEMAS[name].fields[0].name
        bad = F.col(first).isNull() | F.col("load_date").isNull()
        flagged = df.withColumn("_rejected", bad)
        # Range-partition on (load date, key) so each task writes a few neighbouring days (files grow
        # with days plus tasks, not days times tasks) while one very large day still spans tasks.
        accepted = flagged.filter(~F.col("_rejected")).drop("_rejected").repartitionByRange("load_date", first)
        store.overwrite(f"landed_{name}", accepted, partition_by=["load_date"])
        rejects.append(
            flagged.filter(F.col("_rejected")).select(
                F.lit(name).alias("table_name"), F.col("load_date"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
            )
        )
        counts.append(
            flagged.groupBy("load_date").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~F.col("_rejected")).alias("rows_accepted"),
                F.count_if(F.col("_rejected")).alias("rows_rejected"),
            ).select(F.lit(name).alias("table_name"), "load_date", "rows_read", "rows_accepted", "rows_rejected")
        )
    store.overwrite("quarantine", union_all(rejects))
    return store.overwrite("landing_counts", union_all(counts))


# -- landing operations ---------------------------------------------------------

def land_snapshot(df: DataFrame, key: Sequence[str] | str, load_date) -> DataFrame:
    """A whole master table as one new delivery: the latest row per key, stamped ``load_date``."""
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(df, keys)
    return latest.withColumn("load_date", F.lit(load_date).cast("date")).select(*df.columns)


def land_dated_batch(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    child_line: str,
    date_col: str,
    day,
    load_date,
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One business day's parents (optionally the ``limit`` lowest keys) and only their children.

    Each parent key keeps its latest delivery, each (child key, line) likewise,
    and every row is restamped with ``load_date``.  Children are taken with a
    semi join on the chosen parents, so only matching rows leave the scan.
    """
    day_rows = parent.filter(F.col(date_col) == F.lit(day).cast("date")).distinct()
    chosen = latest_per_key(day_rows, [parent_key])
    if limit is not None:
        chosen = chosen.orderBy(parent_key).limit(limit)
    kids = child.distinct().join(chosen.select(F.col(parent_key).alias(child_key)), child_key, "left_semi")
    kids = latest_per_key(kids, [child_key, child_line])
    stamp = F.lit(load_date).cast("date")
    return (chosen.withColumn("load_date", stamp).select(*parent.columns),
            kids.withColumn("load_date", stamp).select(*child.columns))


def land_amended_version(
    df: DataFrame,
    key: str,
    where: Column,
    assignments: Mapping[str, Column],
    load_date,
    already_landed: DataFrame | None = None,
) -> DataFrame:
    """The latest row of each chosen key with some columns changed, as a new version on ``load_date``.

    Keys that already have a row on ``load_date`` in ``already_landed`` are
    skipped, so landing the same amendment twice appends nothing the second time.
    """
    latest = latest_per_key(df.filter(where), [key])
    out = latest.withColumns(dict(assignments)).withColumn("load_date", F.lit(load_date).cast("date"))
    out = out.select(*df.columns)
    if already_landed is not None:
        landed = already_landed.filter(F.col("load_date") == F.lit(load_date).cast("date")).select(key)
        out = out.join(landed, key, "left_anti")
    return out


def sample_keys(df: DataFrame, key: str, n: int, seed: str, rank_col: str = "pick_rank") -> DataFrame:
    """Exactly ``n`` distinct keys in a repeatable pseudo-random order.

    Keys are ordered by MD5 of ``seed|key`` (ties by key) and the first ``n``
    kept; ``orderBy().limit()`` becomes a top-k that keeps only n rows per task.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    h = F.md5(F.concat(F.lit(f"{seed}|"), F.col(key).cast("string")))
    top = keys.withColumn("_h", h).orderBy("_h", key).limit(n)
    # At most n rows remain, so one ordered window over them is bounded.
    from pyspark.sql import Window

    return top.select(key, F.row_number().over(Window.orderBy("_h", key)).cast("int").alias(rank_col))


def row_counts(frames: Mapping[str, DataFrame], load_date=None, label: str = "table_name") -> DataFrame:
    """Row count of each named frame (optionally of one load date); an empty frame counts 0."""
    parts = []
    for name, df in frames.items():
        rows = df if load_date is None else df.filter(F.col("load_date") == F.lit(load_date).cast("date"))
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count")))
    return union_all(parts)
