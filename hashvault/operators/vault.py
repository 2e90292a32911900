"""Raw-vault loaders: hubs, links, satellites and transactional links.

Each loader returns the rows to write.  With ``existing=None`` it is a first
load (or a full refresh); with a stored table it returns only what the table
lacks, so appending the result and rerunning adds nothing.  Loaders accept
many load dates in one batch, because every run rereads all landed rows.

Scale notes
-----------
* Hubs and links first keep the earliest load date of rows that are equal
  otherwise.  That is a hash aggregate, combined before the shuffle without
  sorting, so a hot key (a key account, a dominant supplier) is reduced to a
  few rows on every map task.  Keys with few rows each are dealt by key instead.
* Satellites first reduce to one row per (key, load date) the same way; the
  change-detection window then sees at most one row per key and load date,
  which bounds a key's group by the number of load dates, not by its rows.
* Incremental runs compare against the stored table with anti joins and a
  per-key high-water mark; stored rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashvault.operators.common import pick_per_key, union_all


@dataclass(frozen=True)
class Source:
    """One staged input of a hub or link, with the record source it stamps.

    ``columns`` maps each output column to the staged column that feeds it, for
    multi-source loads whose stages name the same key differently.
    """

    df: DataFrame
    record_source: str | None = None
    columns: dict[str, str] | None = None


def _as_sources(sources: DataFrame | Source | Sequence[DataFrame | Source]) -> list[Source]:
    if isinstance(sources, DataFrame | Source):
        sources = [sources]
    return [s if isinstance(s, Source) else Source(s) for s in sources]


def _first_sighting(
    sources: DataFrame | Source | Sequence[DataFrame | Source],
    pk: str,
    required: Sequence[str],
    carried: Sequence[str],
    ldts: str,
    record_source: str,
    tie_break: Sequence[str] = (),
    deal_by_key: bool = False,
) -> DataFrame:
    """Earliest row of each ``pk`` over all sources.

    Ties on the load date go to the first-listed source, then to the lowest
    ``tie_break`` columns, then to the remaining output columns.
    """
    out_cols = [pk, *carried, ldts, record_source]
    parts = []
    for rank, src in enumerate(_as_sources(sources)):
        mapping = src.columns or {}
        cols = []
        for c in [pk, *carried, ldts]:
            cols.append(F.col(mapping.get(c, c)).alias(c))
        rs = F.lit(src.record_source) if src.record_source is not None else F.col(
            mapping.get(record_source, record_source))
        frame = src.df.select(*cols, rs.cast("string").alias(record_source), F.lit(rank).alias("_rank"))
        cond = F.col(pk).isNotNull()
        for r in required:
            cond = cond & F.col(r).isNotNull()
        parts.append(frame.filter(cond))
    rows = union_all(parts)
    if deal_by_key:
        rows = rows.repartition(pk)
    else:
        # Of rows that differ in their load date only, the earliest is the first in any order that begins with it.
        rows = rows.groupBy(*(c for c in rows.columns if c != ldts)).agg(F.min(ldts).alias(ldts))
    order = [ldts, "_rank", *tie_break]
    return pick_per_key(rows, [pk], order).select(*out_cols)


def hub(
    sources: DataFrame | Source | Sequence[DataFrame | Source],
    pk: str,
    nk: str | Sequence[str],
    ldts: str = "load_date",
    record_source: str = "record_source",
    existing: DataFrame | None = None,
    deal_by_key: bool = False,
) -> DataFrame:
    """First sighting of every business key; rows with a missing key part are dropped.

    ``deal_by_key`` is for keys with few rows each, where reducing them ahead of the shuffle saves nothing.
    """
    nks = [nk] if isinstance(nk, str) else list(nk)
    rows = _first_sighting(sources, pk, nks, nks, ldts, record_source, deal_by_key=deal_by_key)
    if existing is not None:
        rows = rows.join(existing.select(pk), pk, "left_anti")
    return rows


def link(
    sources: DataFrame | Source | Sequence[DataFrame | Source],
    pk: str,
    fks: Sequence[str],
    ldts: str = "load_date",
    record_source: str = "record_source",
    existing: DataFrame | None = None,
    required: Sequence[str] | None = None,
    deal_by_key: bool = False,
) -> DataFrame:
    """First sighting of every relationship; rows missing a foreign key are dropped.

    ``required`` names the staged columns that must be present (by default the
    hub keys themselves), ``deal_by_key`` is as for :func:`hub`.
    """
    req = list(fks) if required is None else list(required)
    rows = _first_sighting(sources, pk, req, list(fks), ldts, record_source, tie_break=list(fks), deal_by_key=deal_by_key)
    if existing is not None:
        rows = rows.join(existing.select(pk), pk, "left_anti")
    return rows


def transactional_link(
    df: DataFrame,
    pk: str,
    fks: Sequence[str],
    payload: Sequence[str],
    eff: str = "effective_from",
    ldts: str = "load_date",
    record_source: str = "record_source",
    existing: DataFrame | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One immutable event per key: the earliest delivery, ties by ``tie_break`` then the rest."""
    out_cols = [pk, *fks, *payload, eff, ldts, record_source]
    cond = F.col(pk).isNotNull()
    for c in fks:
        cond = cond & F.col(c).isNotNull()
    rows = df.select(*out_cols).filter(cond)
    if existing is not None:
        rows = rows.join(existing.select(pk), pk, "left_anti")
    return pick_per_key(rows, [pk], [ldts, *tie_break]).select(*out_cols)


def satellite_candidates(
    df: DataFrame,
    pk: str,
    hashdiff: str,
    payload: Sequence[str],
    eff: str = "effective_from",
    ldts: str = "load_date",
    record_source: str = "record_source",
    deal_by_key: bool = False,
) -> DataFrame:
    """One row per (key, load date): the lowest (hashdiff, effective date, payload), NULLs last.

    ``deal_by_key`` is for keys with few rows each, where reducing them ahead of the shuffle saves nothing: rows are
    dealt by key once, and all later steps of a satellite keep that partitioning.
    """
    out_cols = [pk, hashdiff, *payload, eff, ldts, record_source]
    rows = df.select(*out_cols).filter(F.col(pk).isNotNull())
    rows = rows.repartition(pk) if deal_by_key else rows.distinct()
    return pick_per_key(rows, [pk, ldts], [hashdiff, eff, *payload]).select(*out_cols)


def satellite(
    df: DataFrame,
    pk: str,
    hashdiff: str,
    payload: Sequence[str],
    eff: str = "effective_from",
    ldts: str = "load_date",
    record_source: str = "record_source",
    existing: DataFrame | None = None,
    deal_by_key: bool = False,
) -> DataFrame:
    """A version each time a key's hashdiff changes, in load-date order.

    A, A, B, A gives three versions.  Incrementally only rows later than the
    key's latest stored load date count, and the first of them is compared
    with that stored version's hashdiff.
    """
    cands = satellite_candidates(df, pk, hashdiff, payload, eff, ldts, record_source, deal_by_key)
    out_cols = cands.columns
    seed = None
    if existing is not None:
        latest = existing.groupBy(pk).agg(
            F.max(F.struct(F.col(ldts).alias("l"), F.col(hashdiff).alias("h"))).alias("_s")
        ).select(pk, F.col("_s.l").alias("_stored_ldts"), F.col("_s.h").alias("_stored_hd"))
        cands = cands.join(latest, pk, "left").filter(
            F.col("_stored_ldts").isNull() | (F.col(ldts) > F.col("_stored_ldts"))
        )
        seed = F.col("_stored_hd")
    w = Window.partitionBy(pk).orderBy(ldts)
    prev = F.lag(hashdiff).over(w)
    if seed is not None:
        prev = F.coalesce(prev, seed)
    return (
        cands.withColumn("_prev", prev)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(hashdiff)))
        .select(*out_cols)
    )
