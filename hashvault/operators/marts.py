"""Mart builders: a type-2 dimension condensed from snapshots, and an order fact.

The dimension can be fed two ways that give the same rows:

* from resolved PIT rows (key, day, hashdiff, attributes) — the textbook route,
  whose input is keys x days;
* from satellite versions placed on the spine (:func:`versions_on_spine`) — each
  version moves to the first spine day on or after its load date and the latest
  one per day wins.  Its input grows with versions, not with keys x days, which
  is the route to use when the spine is long or the key count is large.

Either way the change points are found with ``lag`` and the validity ends with
``lead`` over one window specification, so the two share a single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.functions.hashing import surrogate_key
from hashvault.operators.common import pick_per_key
from hashvault.operators.temporal import DateSpine

# End of a version that is still open.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
# Customer key of a fact whose dimension lookup failed.
UNKNOWN_MEMBER = "UNKNOWN"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def versions_on_spine(sat: DataFrame, pk: str, spine: DateSpine, columns: Sequence[str],
                      sat_ldts: str = "load_date", as_of: str = "as_of_date") -> DataFrame:
    """Satellite versions moved to the first spine day on or after their load date.

    Several versions on one day keep the latest; versions after the last spine
    day are dropped.  The result is one row per (key, day) on which the active
    version changes identity, with that version's columns.
    """
    idx = spine.first_index_on_or_after(F.col(sat_ldts))
    placed = sat.select(pk, sat_ldts, *columns, idx.alias("_idx")).filter(F.col("_idx") < spine.size)
    latest = pick_per_key(placed, [pk, "_idx"], [(sat_ldts, True)])
    return latest.select(pk, spine.date_at(F.col("_idx")).alias(as_of), *columns)


def scd2(
    snapshots: DataFrame,
    key: str,
    as_of: str,
    hashdiff: str,
    attrs: Sequence[str],
    sk: str = "customer_sk",
    updated_at: Column | None = None,
    existing: DataFrame | None = None,
    existing_hashdiff: DataFrame | None = None,
) -> DataFrame:
    """Condense (key, day, hashdiff, attrs) snapshots into validity ranges.

    A day opens a version when its hashdiff is the key's first or differs from
    the previous day's.  ``valid_from`` is that day; ``valid_to`` the next
    version's start at midnight, or the open end; ``is_current`` marks the open
    version; the surrogate key hashes (key, valid_from).

    Incrementally (``existing`` given) only days after the stored high-water mark
    (its greatest ``valid_from``) count.  The first of them is compared with the
    key's current stored version, whose hashdiff ``existing_hashdiff`` supplies as
    (key, hashdiff).  The result is the rows to merge on ``sk``: new versions,
    plus each superseded current row once, closed at the earliest new start.
    """
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    snaps = snapshots.select(key, as_of, hashdiff, *attrs)
    seed = None
    if existing is not None:
        mark = existing.agg(F.max("valid_from").alias("m")).first()["m"]
        if mark is not None:
            snaps = snaps.filter(F.col(as_of) > F.lit(mark))
            current = existing.filter(F.col("is_current")).select(key, "valid_from", sk)
            seeds = current.join(existing_hashdiff.select(key, F.col(hashdiff).alias("_seed")), key, "inner")
            snaps = snaps.join(seeds.select(key, "_seed"), key, "left")
            seed = F.col("_seed")
        else:
            existing = None
    w = Window.partitionBy(key).orderBy(as_of)
    prev = F.lag(hashdiff).over(w)
    if seed is not None:
        prev = F.coalesce(prev, seed)
    changes = snaps.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(hashdiff))
    )
    versions = changes.select(
        key,
        *attrs,
        F.col(as_of).alias("valid_from"),
        F.coalesce(F.lead(as_of).over(w).cast("timestamp_ntz"), open_end()).alias("valid_to"),
    )
    new_rows = versions.select(
        surrogate_key(key, "valid_from").alias(sk),
        key,
        *attrs,
        "valid_from",
        "valid_to",
        (F.col("valid_to") == open_end()).alias("is_current"),
        stamp.alias("updated_at"),
    )
    if existing is None:
        return new_rows
    first_new = versions.groupBy(key).agg(F.min("valid_from").alias("_close_at"))
    closing = (
        existing.filter(F.col("is_current"))
        .join(first_new, key, "inner")
        .withColumn("valid_to", F.col("_close_at").cast("timestamp_ntz"))
        .withColumn("is_current", F.lit(False))
        .withColumn("updated_at", stamp)
        .select(*new_rows.columns)
    )
    return new_rows.unionByName(closing)


def latest_per_order(sat: DataFrame, pk: str, ldts: str = "load_date") -> DataFrame:
    """Latest satellite row of each key (one row per key and load date is guaranteed).

    An order has few versions, so its rows are dealt by key before they are sorted.
    """
    return pick_per_key(sat.repartition(pk), [pk], [(ldts, True)])


def fact(
    sat: DataFrame,
    link: DataFrame,
    dim: DataFrame,
    pk: str,
    dim_key: str,
    dim_sk: str,
    columns: dict[str, str],
    sk: str,
    updated_at: Column | None = None,
    high_water: object | None = None,
    ldts: str = "load_date",
) -> DataFrame:
    """Latest satellite row per key, through the link, to the current dimension key or UNKNOWN.

    ``columns`` maps output names to satellite columns.  With ``high_water`` only
    satellite rows strictly later than it are considered (incremental load).  An
    order with no link row is dropped; each link row gives one fact row.
    """
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    rows = sat if high_water is None else sat.filter(F.col(ldts) > F.lit(high_water))
    latest = latest_per_order(rows, pk, ldts)
    current = dim.filter(F.col("is_current")).select(dim_key, dim_sk)
    # The short link rows meet the dimension first, so that the wide order rows are shuffled once.
    customers = link.select(dim_key, pk).join(current, dim_key, "left")
    out = latest.join(customers, pk, "inner")
    return out.select(
        surrogate_key(pk).alias(sk),
        pk,
        F.coalesce(F.col(dim_sk), F.lit(UNKNOWN_MEMBER)).alias(dim_sk),
        dim_key,
        *[F.col(src).alias(name) for name, src in columns.items()],
        F.col(ldts),
        stamp.alias("updated_at"),
    )
