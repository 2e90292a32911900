"""Staging: derived columns, hash keys and hashdiffs added to a raw stage.

A stage keeps every source column, then adds derived columns (aliases,
constants, SQL expressions), then hashed columns, which may read the derived
ones.  Both steps are plain projections, so a stage costs no shuffle and
Catalyst prunes the hashes no consumer reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_from_texts, hashdiff, hashdiff_from_texts, key_text


@dataclass(frozen=True)
class HashDiff:
    """Columns of a change fingerprint, keyed by the name that fixes their order."""

    columns: Mapping[str, str]
    case_sensitive: bool = False


@dataclass(frozen=True)
class StageSpec:
    """What a stage adds to its source rows."""

    derived: Mapping[str, str | Column] = field(default_factory=dict)
    hash_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    hashdiffs: Mapping[str, HashDiff] = field(default_factory=dict)


def cut_down(spec: StageSpec, columns: Iterable[str]) -> tuple[StageSpec, set[str]]:
    """What a stage has to add for these of its columns only, and the source columns that this takes."""
    wanted = set(columns)
    hash_keys = {n: parts for n, parts in spec.hash_keys.items() if n in wanted}
    hashdiffs = {n: hd for n, hd in spec.hashdiffs.items() if n in wanted}
    read = (wanted - hash_keys.keys() - hashdiffs.keys()).union(
        *hash_keys.values(), *(hd.columns.values() for hd in hashdiffs.values()))
    derived = {n: v for n, v in spec.derived.items() if n in read}
    return StageSpec(derived, hash_keys, hashdiffs), (read - derived.keys()) | {
        v for v in derived.values() if isinstance(v, str) and v.isidentifier()}


def derived_value(spec: str | Column) -> Column:
    """A derived column: ``!TEXT`` is a constant, a bare name an alias, anything else SQL."""
    if isinstance(spec, Column):
        return spec
    if spec.startswith("!"):
        return F.lit(spec[1:])
    if spec.isidentifier():
        return F.col(spec)
    return F.expr(spec)


def derive(df: DataFrame, derived: Mapping[str, str | Column]) -> DataFrame:
    """Add or replace columns; a derived name may overwrite a source column."""
    if not derived:
        return df
    return df.withColumns({name: derived_value(v) for name, v in derived.items()})


def stage(df: DataFrame, spec: StageSpec, include_source: bool = True) -> DataFrame:
    """Source columns, then derived ones, then hash keys and hashdiffs.

    Every column that feeds a hash is normalised to text once, in its own
    projection, and all hashes are built from those texts; a column used by
    several keys is not converted again for each.
    """
    source_cols = list(df.columns) if include_source else []
    out = derive(df, spec.derived)
    fed = []
    for parts in spec.hash_keys.values():
        fed += [p for p in parts if p not in fed]
    for hd in spec.hashdiffs.values():
        fed += [c for c in hd.columns.values() if c not in fed]
    types = {f.name: f.dataType for f in out.schema.fields}
    text_of = {c: f"_text_{i}" for i, c in enumerate(fed)}
    out = out.withColumns({text_of[c]: key_text(c, types.get(c)) for c in fed})
    hashed: dict[str, Column] = {
        name: hash_from_texts([F.col(text_of[p]) for p in parts]) for name, parts in spec.hash_keys.items()
    }
    for name, hd in spec.hashdiffs.items():
        if hd.case_sensitive:
            hashed[name] = hashdiff(hd.columns, case_sensitive=True)
        else:
            hashed[name] = hashdiff_from_texts({n: F.col(text_of[c]) for n, c in hd.columns.items()})
    out = out.withColumns(hashed) if hashed else out
    derived_names = [n for n in spec.derived if n not in source_cols]
    keep = source_cols + derived_names + list(hashed)
    return out.select(*keep)
