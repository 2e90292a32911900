"""Drop boilerplate lines: those that stand on too large a share of one host's pages.

A line is what stands between line feeds, compared without the spaces around it.  For every host, the
pages that contain a line are divided by the host's pages; a line above ``max_ratio``, and on at least
``min_pages`` pages, goes from all pages of that host.  Small hosts can't reach that number; there a line
goes that stands on more than ``few_ratio`` of the pages, and on at least ``few_pages``.  At most (lines per
page) / max_ratio lines of a host can be above the ratio, so each host's list is bounded whatever its number
of pages.

Copies of a text count as one page: they say nothing about the host's layout, and a text that is copied often
would lose all its lines.

Defined cases: a null text stays null; blank lines are never dropped; rows without a host form a host of
their own; repeated rows count once and are cleaned alike; extra columns pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.scratch import stored, table


def _keys(text: Column) -> Column:
    """One hash for each line of a text, null for a blank line."""
    return F.transform(F.split(text, "\n"), _key)


def _key(line: Column) -> Column:
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def boilerplate(docs: DataFrame, host: str, text: str, max_ratio: float, min_pages: int, few_ratio: float,
                few_pages: int) -> DataFrame:
    """(site, boilerplate): for each host the hashes of its boilerplate lines."""
    pages = docs.select(F.col(host).alias("site"), F.xxhash64(text).alias("page"),
                        F.array_distinct(_keys(F.col(text))).alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", F.explode("lines").alias("line"))
    counts = lines.filter("line IS NOT NULL").groupBy("site", "line").agg(F.count("*").alias("on_pages"))
    ratio = F.when(F.col("on_pages") >= min_pages, max_ratio).otherwise(max(few_ratio, max_ratio))
    return (counts.filter(F.col("on_pages") >= min(few_pages, min_pages)).alias("c")
            .join(totals.alias("t"), F.expr("c.site <=> t.site"))
            .filter(F.col("on_pages") > ratio * F.col("pages"))
            .groupBy("c.site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01,
                           min_pages: int = 5, few_ratio: float = 0.5,
                           few_pages: int = 3) -> tuple[DataFrame, Column, Column]:
    """Rows of docs as ``row`` beside their text without boilerplate (``clean``) and ``n_dropped`` lines."""
    # Stored first, so that Spark knows its true size when it chooses the join.
    sites = stored(boilerplate(docs, host, text, max_ratio, min_pages, few_ratio, few_pages), "boilerplate")
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("page_site"), F.col(text).alias("body"))
    lines = F.split("body", "\n")
    return (rows.join(sites, F.expr("page_site <=> site"), "left")
            .withColumn("drop", F.array_intersect(_keys(F.col("body")), F.array_compact("boilerplate")))
            .withColumn("kept", F.when(F.size("drop") > 0, F.filter(
                lines, lambda x: ~F.coalesce(F.array_contains("drop", _key(x)), F.lit(False)))))
            .select("row", F.when(F.col("kept").isNull(), F.col("body")).otherwise(F.array_join("kept", "\n"))
                    .alias("clean"),
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped")))


def without_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that remains and the number of lines dropped."""
    out = drop_boilerplate_lines(table(spark, folder, "documents"))
    return out.select("row.doc_id", "row.source", F.col("clean").alias("text"), "n_dropped")
