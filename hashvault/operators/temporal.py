"""Time-aware operators: date spine, as-of join, point-in-time table and its resolution.

The spine is a regular calendar (start, end exclusive, step in days) fixed by
parameters, never by data, so its size is known before any job runs and it
may be broadcast.  Because it is regular, the spine position of any date is
arithmetic; the PIT is generated by expanding each satellite version over the
spine positions it covers, which needs no join between keys and dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashvault.functions.hashing import GHOST_KEY

# Pointer load timestamp of a PIT row whose key has no version yet.
GHOST_LDTS = dt.datetime(1900, 1, 1, 0, 0, 0)
# The keys of a PIT are dealt over this many partitions per core.
PIT_SPREAD = 2


def _to_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


@dataclass(frozen=True)
class DateSpine:
    """Every ``step_days``-th day from ``start`` up to, not including, ``end``."""

    start: dt.date | str
    end: dt.date | str
    step_days: int = 1

    def __post_init__(self):
        object.__setattr__(self, "start", _to_date(self.start))
        object.__setattr__(self, "end", _to_date(self.end))
        if self.step_days < 1:
            raise ValueError("step_days must be positive")

    @property
    def size(self) -> int:
        days = (self.end - self.start).days
        return max(0, -(-days // self.step_days))

    @property
    def last(self) -> dt.date | None:
        return None if self.size == 0 else self.start + dt.timedelta(days=(self.size - 1) * self.step_days)

    def after(self, day: dt.date | None) -> DateSpine:
        """The spine's days later than ``day``; all of them when it is None."""
        if day is None or day < self.start:
            return self
        steps = (day - self.start).days // self.step_days + 1
        return DateSpine(min(self.end, self.start + dt.timedelta(days=steps * self.step_days)), self.end, self.step_days)

    def to_df(self, spark: SparkSession, name: str = "as_of_date") -> DataFrame:
        """The spine as a DataFrame; empty when start is not before end."""
        return spark.range(self.size).select(
            F.date_add(F.lit(self.start), (F.col("id") * self.step_days).cast("int")).alias(name)
        )

    def first_index_on_or_after(self, d: Column) -> Column:
        """Spine position of the first day on or after ``d`` (may be past the end)."""
        days = F.datediff(d, F.lit(self.start))
        idx = F.greatest(F.lit(0), F.ceil(days / F.lit(self.step_days)).cast("int"))
        return F.when(d.isNotNull(), idx)

    def date_at(self, idx: Column) -> Column:
        return F.date_add(F.lit(self.start), (idx * self.step_days).cast("int"))


def date_spine(spark: SparkSession, start, end, step_days: int = 1, name: str = "as_of_date") -> DataFrame:
    """One row per step between two dates, end exclusive."""
    return DateSpine(start, end, step_days).to_df(spark, name)


def _range_positions(start_idx: Column, end_idx: Column) -> Column:
    """Array of positions in [start, end); empty when the range is empty."""
    return F.when(end_idx > start_idx, F.sequence(start_idx, end_idx - 1)).otherwise(
        F.array().cast("array<int>")
    )


def pit(
    hub: DataFrame,
    pk: str,
    spine: DateSpine,
    satellites: dict[str, DataFrame],
    sat_ldts: str = "load_date",
    as_of: str = "as_of_date",
) -> DataFrame:
    """Point-in-time rows: each hub key on each spine day, pointing at each satellite's active version.

    For satellite ``s`` the row carries ``s_pk`` and ``s_ldts``: the key and the
    greatest load date on or before the day, or the ghost pointer (32 zeros,
    1900-01-01) before the key's first version.  Only one satellite is needed by
    the warehouse; several are joined on (key, day).
    """
    result = None
    keys = hub.select(pk)
    for sat_name, sat in satellites.items():
        part = _pit_one(keys, pk, spine, sat.select(pk, sat_ldts), sat_name, sat_ldts, as_of)
        result = part if result is None else result.join(part, [pk, as_of], "inner")
    return result


def _pit_one(keys: DataFrame, pk: str, spine: DateSpine, versions: DataFrame, name: str,
             sat_ldts: str, as_of: str) -> DataFrame:
    n = F.lit(spine.size)
    # Every key has a row on every day, so keys dealt evenly give output dealt evenly.  The rows of a key are written
    # one after the other, which leaves Parquet little more to store than each key and each pointer once.
    parts = keys.sparkSession.sparkContext.defaultParallelism * PIT_SPREAD
    w = Window.partitionBy(pk).orderBy(sat_ldts)
    segs = versions.repartition(parts, pk).distinct().select(
        pk,
        F.col(sat_ldts).alias("_ldts"),
        F.least(spine.first_index_on_or_after(F.col(sat_ldts)), n).alias("_from"),
        F.least(
            F.coalesce(spine.first_index_on_or_after(F.lead(sat_ldts).over(w)), n), n
        ).alias("_to"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    joined = keys.repartition(parts, pk).distinct().join(segs, pk, "left")
    ghost_to = F.coalesce(F.col("_from"), n)
    has_version = F.col("_ldts").isNotNull()
    ghost_seg = F.struct(F.lit(0).alias("f"), ghost_to.alias("t"), F.lit(True).alias("g"),
                         F.lit(None).cast("date").alias("l"))
    version_seg = F.struct(F.col("_from").alias("f"), F.col("_to").alias("t"), F.lit(False).alias("g"),
                           F.col("_ldts").alias("l"))
    segments = F.when(~has_version, F.array(ghost_seg)).when(
        F.col("_first"), F.array(ghost_seg, version_seg)
    ).otherwise(F.array(version_seg))
    seg = joined.select(pk, F.explode(segments).alias("s")).select(
        pk, F.col("s.g").alias("_ghost"), F.col("s.l").alias("_l"), F.col("s.f").alias("_f"), F.col("s.t").alias("_t"))
    seg = seg.sortWithinPartitions(pk, "_f")
    exploded = seg.select(
        pk, "_ghost", "_l", F.explode(_range_positions(F.col("_f"), F.col("_t"))).alias("_idx"),
    )
    return exploded.select(
        pk,
        spine.date_at(F.col("_idx")).alias(as_of),
        F.when(F.col("_ghost"), F.lit(GHOST_KEY)).otherwise(F.col(pk)).alias(f"{name}_pk"),
        F.when(F.col("_ghost"), F.lit(GHOST_LDTS).cast("timestamp_ntz"))
        .otherwise(F.col("_l").cast("timestamp_ntz")).alias(f"{name}_ldts"),
    )


def pit_runs(pit_rows: DataFrame, as_of: str = "as_of_date") -> DataFrame:
    """Rows that differ only in their day as one row, with the ``days`` as (first, last, number, sum) since 1970.

    A key has as many runs as versions, however long the spine is.  Tasks combine the rows that they read before anything
    is shuffled, so joins and comparisons of PITs should be made on runs.  :func:`run_days` gives the days back.
    """
    day = F.unix_date(as_of)
    days = F.struct(F.min(day).alias("first"), F.max(day).alias("last"), F.count(day).alias("n"), F.sum(day).alias("sum"))
    return pit_rows.groupBy(*(c for c in pit_rows.columns if c != as_of)).agg(days.alias("days"))


def run_days(days: str = "days") -> Column:
    """The days of a run as an array; days that don't follow each other at one step are an error."""
    first, last, n, total = (F.col(f"{days}.{c}") for c in ("first", "last", "n", "sum"))
    step = F.greatest(F.lit(1), F.expr(f"({days}.last - {days}.first) DIV greatest({days}.n - 1, 1)")).cast("int")
    regular = (first + (n - 1) * step == last) & (2 * total == n * (first + last))
    broken = F.raise_error(F.lit("the days of a PIT pointer must follow each other on one spine"))
    return F.transform(F.when(regular, F.sequence(first, last, step)).otherwise(broken.cast("array<int>")),
                       F.date_from_unix_date)


def pit_changes(pit_rows: DataFrame, as_of: str = "as_of_date") -> DataFrame:
    """The first row of each pointer: the only days on which what the pointers resolve to can change."""
    runs = pit_runs(pit_rows, as_of)
    return runs.withColumn(as_of, F.date_from_unix_date("days.first")).select(*pit_rows.columns)


def without_keys(pit_rows: DataFrame, keys: DataFrame, pk: str, as_of: str = "as_of_date") -> DataFrame:
    """The PIT rows of all other keys."""
    kept = pit_runs(pit_rows, as_of).join(keys, pk, "left_anti")
    return kept.withColumn(as_of, F.explode(run_days())).select(*pit_rows.columns)


def pit_additions(existing: DataFrame, hub: DataFrame, pk: str, spine: DateSpine, satellites: dict[str, DataFrame],
                  sat_ldts: str = "load_date", as_of: str = "as_of_date") -> DataFrame:
    """What a stored PIT lacks: later days for the keys it has, and all days for keys that are new to the hub.

    Stored rows stay right for as long as no satellite gains a version on or before the last stored day; keys
    with such versions go to :func:`pit_incremental`.
    """
    # Every stored key has a row on every stored day.
    last = existing.agg(F.max(as_of)).first()[0]
    stored = existing.filter(F.col(as_of) == F.lit(last)).select(pk)
    added = pit(hub.join(stored, pk, "left_anti"), pk, spine, satellites, sat_ldts, as_of)
    gained = spine.after(last)
    if not gained.size:
        return added
    return added.unionByName(pit(hub.join(stored, pk, "left_semi"), pk, gained, satellites, sat_ldts, as_of))


def pit_incremental(
    existing: DataFrame | None,
    hub: DataFrame,
    pk: str,
    spine: DateSpine,
    satellites: dict[str, DataFrame],
    changed_keys: DataFrame | None = None,
    sat_ldts: str = "load_date",
    as_of: str = "as_of_date",
) -> DataFrame:
    """Stored PIT brought up to date, with the rows of ``changed_keys`` built anew.

    ``changed_keys`` lists keys whose stored rows may have become wrong: their satellites gained versions on
    stored days, or lost some.  Every other stored key keeps its rows.  The result equals a full rebuild.
    """
    if existing is None:
        return pit(hub, pk, spine, satellites, sat_ldts, as_of)
    if changed_keys is None:
        return existing.unionByName(pit_additions(existing, hub, pk, spine, satellites, sat_ldts, as_of))
    changed = changed_keys.select(pk).distinct()
    rest = hub.join(changed, pk, "left_anti")
    added = pit_additions(existing, rest, pk, spine, satellites, sat_ldts, as_of)
    rebuilt = pit(hub.join(changed, pk, "left_semi"), pk, spine, satellites, sat_ldts, as_of)
    return without_keys(existing, changed, pk, as_of).unionByName(added).unionByName(rebuilt)


def resolve(pit_rows: DataFrame, sat: DataFrame, pk: str, pointer_ldts: str, columns: Sequence[str],
            sat_ldts: str = "load_date", as_of: str = "as_of_date") -> DataFrame:
    """Attributes as of each PIT day: join the pointer to its satellite row; ghost days drop out.

    Pointers meet the satellite once for all their days, which are laid out after the join.
    """
    real = pit_rows.filter(F.col(pointer_ldts) != F.lit(GHOST_LDTS).cast("timestamp_ntz")).select(
        pk, as_of, F.col(pointer_ldts).cast("date").alias("_ptr")
    )
    s = sat.select(pk, F.col(sat_ldts).alias("_ptr"), *columns)
    found = pit_runs(real, as_of).join(s, [pk, "_ptr"], "inner")
    return found.withColumn(as_of, F.explode(run_days())).select(pk, as_of, *columns)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_cols: Sequence[str],
    matched_ts: str | None = None,
) -> DataFrame:
    """Attach to each left row the right row with the same ``by`` and the greatest ``right_ts <= left_ts``.

    ``right`` must hold at most one row per (by, right_ts); reduce it first with
    :func:`hashvault.operators.common.pick_per_key`.  The left side is reduced to
    its distinct (by, left_ts) probes before the as-of step, so a key that owns a
    large share of the left rows still forms a group no larger than its number of
    distinct timestamps; the matches are joined back on (by, left_ts).
    """
    probes = left.select(*[F.col(b) for b in by], F.col(left_ts).alias("_t")).filter(
        F.col("_t").isNotNull()
    ).distinct()
    payload = F.struct(*[F.col(c) for c in right_cols], F.col(right_ts).alias("_rts"))
    r = right.select(*by, F.col(right_ts).alias("_t"), payload.alias("_p"), F.lit(0).alias("_side"))
    p = probes.select(*by, "_t", F.lit(None).cast(r.schema["_p"].dataType).alias("_p"), F.lit(1).alias("_side"))
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        r.unionByName(p)
        .withColumn("_m", F.last("_p", ignorenulls=True).over(w))
        .filter(F.col("_side") == 1)
        .select(*by, F.col("_t").alias(left_ts), "_m")
    )
    joined = left.join(matched, [*by, left_ts], "left")
    extra = [F.col(f"_m.{c}").alias(c) for c in right_cols]
    if matched_ts:
        extra.append(F.col("_m._rts").alias(matched_ts))
    return joined.select(*left.columns, *extra)
