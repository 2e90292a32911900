"""Data-quality checks: each returns the violating rows, so an empty result is a pass.

Row-level checks of one table (not-null, expression) can also be folded into
one aggregate pass per table with :func:`count_failures`, which is how the
suite report runs hundreds of declared checks without one scan each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.operators.common import union_all


def not_null(df: DataFrame, col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    out = df.filter(F.col(col).isNull())
    return out.select(*keep) if keep else out


def unique(df: DataFrame, *cols: str, count_col: str = "n_rows", ignore_nulls: bool = True) -> DataFrame:
    """Values (or value tuples) held by more than one row, with how many.

    For one column NULLs are ignored; for a combination NULL parts compare
    equal to each other, as grouping does.
    """
    rows = df
    if ignore_nulls and len(cols) == 1:
        rows = rows.filter(F.col(cols[0]).isNotNull())
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def relationships(df: DataFrame, col: str, parent: DataFrame, field: str, where: Column | None = None,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` matches no ``parent.field``; ``where`` limits the rows checked."""
    rows = df.filter(F.col(col).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    parents = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    out = rows.join(parents, F.col(col) == F.col("_parent_key"), "left_anti")
    return out.select(*keep) if keep else out


def expression_is_true(df: DataFrame, cond: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``cond`` is false; rows where it is unknown pass."""
    out = df.filter(~cond)
    return out.select(*keep) if keep else out


def uncovered(child: DataFrame, parent: DataFrame, key: str, where: Column | None = None,
              keep: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL keys of ``child`` (optionally filtered) that ``parent`` lacks."""
    rows = child if where is None else child.filter(where)
    cols = [key, *(c for c in (keep or []) if c != key)]
    rows = rows.select(*cols).filter(F.col(key).isNotNull()).dropDuplicates([key]) if keep else \
        rows.select(key).filter(F.col(key).isNotNull()).distinct()
    return rows.join(parent.select(key).distinct(), key, "left_anti")


def orphans(child: DataFrame, parents: Mapping[str, DataFrame], keep: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose key in any named column is missing from that column's parent."""
    out = child.select(*keep)
    missing = F.lit(False)
    for i, (col, parent) in enumerate(parents.items()):
        flag = f"_found_{i}"
        out = out.join(parent.select(F.col(col).alias(f"_k{i}"), F.lit(True).alias(flag)).distinct(),
                       F.col(col) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        missing = missing | F.col(flag).isNull()
    return out.filter(missing).select(*keep)


def single_current(dim: DataFrame, key: str, flag: str = "is_current", count_col: str = "current_count",
                   report_zero: bool = False) -> DataFrame:
    """Keys with more than one current row (and, with ``report_zero``, keys with none)."""
    counts = dim.groupBy(key).agg(F.count_if(F.col(flag)).alias(count_col))
    bad = F.col(count_col) > 1
    if report_zero:
        bad = bad | (F.col(count_col) == 0)
    return counts.filter(bad)


def no_gaps(dim: DataFrame, key: str, start: str = "valid_from", end: str = "valid_to",
            next_col: str = "next_valid_from") -> DataFrame:
    """Versions whose end is not the next version's start (at midnight): gaps and overlaps."""
    w = Window.partitionBy(key).orderBy(start)
    return (
        dim.select(key, start, end)
        .withColumn(next_col, F.lead(start).over(w))
        .filter(F.col(next_col).isNotNull() & (F.col(end) != F.col(next_col).cast("timestamp_ntz")))
    )


def _side_by_side(values: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """One row holding one aggregate of each named frame, built by union and a single aggregate."""
    parts = [df.agg(expr.alias("_v")).select(F.lit(name).alias("_name"), F.col("_v"))
             for name, (df, expr) in values.items()]
    stacked = union_all(parts)
    return stacked.agg(*[F.max(F.when(F.col("_name") == F.lit(n), F.col("_v"))).alias(n) for n in values])


def counts_match(counts: Mapping[str, Column], frames: Mapping[str, DataFrame], label: str,
                 label_col: str = "layer") -> DataFrame:
    """One row with every named count when they disagree, else none.

    ``counts`` maps an output column to an aggregate over the frame of the same name.
    """
    row = _side_by_side({name: (frames[name], expr) for name, expr in counts.items()})
    names = list(counts)
    differ = F.lit(False)
    for a, b in zip(names, names[1:]):
        differ = differ | (F.col(a) != F.col(b))
    return row.filter(differ).select(F.lit(label).alias(label_col), *names)


def sums_match(a: DataFrame, a_col: str, b: DataFrame, b_col: str, tolerance: float,
               names: tuple[str, str] = ("a_total", "b_total"), diff_col: str = "difference") -> DataFrame:
    """One row when two exact decimal sums differ by more than ``tolerance``; NULL sums pass."""
    both = _side_by_side({names[0]: (a, F.sum(a_col)), names[1]: (b, F.sum(b_col))})
    both = both.withColumn(diff_col, F.abs(F.col(names[0]) - F.col(names[1])))
    return both.filter(F.col(diff_col) > F.lit(tolerance))


def count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One aggregate pass counting, for each named predicate, the rows where it is true."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return row.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failures)")


def report(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of (check_name, failures, ...) frames into one report."""
    return union_all(list(parts))
