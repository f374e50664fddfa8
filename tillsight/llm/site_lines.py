"""Boilerplate lines of web sites: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PAGE_SHARE = 0.05
MIN_PAGES = 5


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                      max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Digests of each host's boilerplate lines: ``host``, ``lines`` (array of long).

    Pages with the same lines are copies and count as one page: a text that a
    site holds many times is no boilerplate, and removing its lines would leave
    no copy of it.

    A host has few of them however many pages it has: each takes more than
    ``max_share`` of the pages, so there are at most as many as lines on a mean
    page, divided by that share.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    pages = docs.select(F.col(host_col).alias("host"),
                        F.array_distinct(F.transform(lines, _digest)).alias("lines")).distinct()
    # The outer form keeps pages without lines, so that the counts below share one shuffle of the pages.
    seen = (pages.select("host", F.explode_outer("lines").alias("line"))
            .groupBy("host", "line").agg(F.count("line").alias("pages"))
            .where(F.col("pages") >= min_pages))
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("host", "site")
    return (seen.join(totals, F.col("host").eqNullSafe(F.col("site")))
            .where(F.col("pages") > max_share * F.col("total"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages, in their columns, without the lines that repeat across their host.

    A line goes if more than ``max_share`` of the host's pages hold it and at
    least ``min_pages`` do, where copies of a page count once. Lines are compared
    without outer spaces, by a 64-bit digest; how often one page repeats a line
    makes no difference. Blank lines stay. A null host is a host like any other, a null text stays null, and a
    page made of boilerplate alone keeps an empty text. Every row is returned,
    repeated ones too.
    """
    found = boilerplate_lines(docs, host_col, text_col, max_share, min_pages).withColumnRenamed("host", "site")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("page"))
    host, text = F.col("page")[host_col], F.col("page")[text_col]
    lines = F.split(text, "\n")
    hits = F.array_intersect(F.transform(lines, _digest), F.col("lines"))
    kept = F.array_join(F.filter(lines, lambda x: ~F.array_contains(F.col("hits"), _digest(x))), "\n")
    return (rows.join(found, host.eqNullSafe(F.col("site")), "left")
            .select("page", F.when(F.col("lines").isNotNull(), hits).alias("hits"))
            .select(*[F.when(F.size("hits") > 0, kept).otherwise(text).alias(c) if c == text_col
                      else F.col("page")[c].alias(c) for c in docs.columns]))
