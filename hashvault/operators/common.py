"""Relational helpers shared by every loader.

Per-key choices ("the latest row of each key", "the lowest row of each
key and day") are written as grouped ``min`` aggregates over an ordering
struct rather than ``row_number`` windows.  An aggregate is combined on the
map side before the shuffle, so a key that holds a large share of all rows
costs one partial row per input partition instead of one sorted group in one
task.  Every tie-break is total and states its NULL order, so the survivor is
the same on every run, partitioning and executor count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = "1970-01-01"


def _orderable(df: DataFrame, name: str, descending: bool) -> Column:
    """A column that sorts ascending in the wanted direction."""
    if not descending:
        return F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.datediff(F.lit(_EPOCH).cast("date"), F.col(name))
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, T.NumericType):
        return -F.col(name)
    raise TypeError(f"descending order is supported for numbers and dates, not {dtype} ({name})")


def order_struct(df: DataFrame, order: Sequence[str | tuple[str, bool]]) -> Column:
    """Struct that compares like ``ORDER BY order`` with NULLs last in each column.

    ``order`` lists column names, or ``(name, descending)`` pairs.  Each column
    contributes a null flag before its value, so missing values sort after
    present ones whatever the direction.
    """
    fields = []
    for i, item in enumerate(order):
        name, descending = (item, False) if isinstance(item, str) else item
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(_orderable(df, name, descending).alias(f"v{i}"))
    return F.struct(*fields)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | tuple[str, bool]],
) -> DataFrame:
    """One row per key: the first in ``order`` (NULLs last), ties broken by every other column.

    Columns not named in ``keys`` or ``order`` are appended to the ordering in
    schema order, so even exact repeats resolve deterministically.  A column
    ordered ascending is read back from the ordering struct, so each value is
    carried through the shuffle once.
    """
    named = set(keys) | {o if isinstance(o, str) else o[0] for o in order}
    full_order = list(order) + [c for c in df.columns if c not in named]
    others = [c for c in df.columns if c not in keys]
    ascending_at = {}
    for i, item in enumerate(full_order):
        name, descending = (item, False) if isinstance(item, str) else item
        if not descending and name not in ascending_at:
            ascending_at[name] = i
    carried = [c for c in others if c not in ascending_at]
    payload = [order_struct(df, full_order).alias("o")]
    if carried:
        payload.append(F.struct(*carried).alias("r"))
    best = F.min(F.struct(*payload))
    out = [F.col(f"_best.o.v{ascending_at[c]}").alias(c) if c in ascending_at else F.col(f"_best.r.{c}").alias(c)
           for c in others]
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *out).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "load_date") -> DataFrame:
    """Newest row of each key; rows tied on ``ts`` resolve to the lowest remaining columns."""
    return pick_per_key(df, keys, [(ts, True)])


def row_positions(df: DataFrame, order_cols: Sequence[str], name: str = "row_pos",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without funnelling them through one task.

    The first order column, a number, is cut into ranges at boundaries that are taken once, so that counting
    and numbering see the same ranges.  A row's position is its place within its range plus the rows of all
    earlier ranges.  The order among rows equal on ``order_cols`` is left open; NULLs come first.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    key = F.col(order_cols[0])
    cuts = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    part = F.lit(0)
    for c in sorted(set(cuts)):
        part = part + F.when(key > F.lit(c), 1).otherwise(0)
    ranged = df.withColumn("_part", part)
    sizes = {r["_part"]: r["count"] for r in ranged.groupBy("_part").count().collect()}  # one row for each range
    offset = F.lit(0).cast("long")
    for p in sizes:
        offset = F.when(F.col("_part") == p, F.lit(sum(c for q, c in sizes.items() if q < p))).otherwise(offset)
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return ranged.withColumn(name, (place + offset).cast("int")).drop("_part")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
