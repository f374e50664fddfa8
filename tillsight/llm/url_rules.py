"""Allow and block rules for URLs, matched by one sorted sweep over URLs and rules.

A host is written with its labels reversed (``a.example.net`` as
``net.example.a.``), so a host and all its subdomains share a prefix and lie in
one interval of the sort order. URLs and rules are cut into the same ranges of
that order. Within a range one pass in sorted order keeps the rules whose
interval is open on a stack; since prefixes nest, the top closes first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: URLs drawn to place the cuts between ranges. Only the ranges' sizes depend on them.
CUT_SAMPLE = 20_000


def url_host(url: Column) -> Column:
    """The host, A-Z in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path: after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed_host(host: Column) -> Column:
    """Labels in reverse order, each closed by a dot, so a subdomain's form starts with its parent's."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the URLs of sorted ranges; rules come before the URLs they may fit."""
    stack: list[tuple[str, dict, set]] = []  # reversed host, rule and verdict by path, lengths of the paths
    current = None
    for batch in batches:
        at, rules, verdicts = [], [], []
        columns = (batch[c].to_pylist() for c in ("cut", "key", "path", "rule", "verdict"))
        for i, (cut, key, path, rule, verdict) in enumerate(zip(*columns)):
            if cut != current:
                stack, current = [], cut
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = (rule, verdict)
                stack[-1][2].add(len(path))
                continue
            fits = [found for _, by_path, lengths in stack for n in lengths
                    if n <= len(path) and (found := by_path.get(path[:n]))]
            rule, verdict = max(fits, key=lambda found: len(found[0]), default=(None, None))
            at.append(i)
            rules.append(rule)
            verdicts.append(verdict)
        urls = batch.take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [urls["id"], urls["host"], urls["path"], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The verdict on every page's URL: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains of it where the URL's path starts with the rule's.
    Of several the longest wins (host and path together; of two equally long
    ones that with the longer path). If two rules name the same host and path,
    the verdict that sorts last wins, so ``block`` beats ``allow``. ``rule`` is
    the winner's host and path, or null if none fits; ``verdict`` is then
    ``default``.

    Rows are returned one for one, repeated rows and null ids too. A URL that is
    null or has no ``://`` has an empty host and path, which no rule fits. Rules
    with a null host or path are ignored. Other columns are ignored.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.coalesce(url, F.lit(""))).alias("host"),
                        url_path(F.coalesce(url, F.lit(""))).alias("path"))
    urls = urls.withColumn("key", _reversed_host(F.col("host")))
    # A site may hold a third of all pages: rows of one host are spread by a hash of the whole row.
    place = F.concat("key", F.lit("\0"), F.hex(F.xxhash64("id", "path")))

    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = max(1, urls.count())
    drawn = sorted(r[0] for r in urls.sample(min(1.0, CUT_SAMPLE / total), seed=7).select(place).collect())
    cuts = [drawn[len(drawn) * i // n_ranges] for i in range(1, n_ranges)] if drawn else []

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, p) for p in places.to_pylist()], pa.int32())

    known = rules.select("host", "path", "verdict").dropna().where("host != ''")
    key = _reversed_host(F.col("host"))
    known = known.select(
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", key.alias("key"),
        F.explode(F.sequence(range_of(key), range_of(F.concat(key, F.lit("\U0010ffff"))))).alias("cut"),
        F.concat("host", "path").alias("rule"), "verdict")
    nothing = F.lit(None).cast("string")
    rows = known.unionByName(urls.withColumns({"cut": range_of(place), "rule": nothing, "verdict": nothing}))
    judged = StructType([StructField("id", urls.schema["id"].dataType)]
                        + [StructField(c, StringType()) for c in ("host", "path", "rule", "verdict")])
    swept = (rows.repartition(n_ranges, "cut")
             .sortWithinPartitions("cut", "key", F.col("rule").isNull(), "verdict")
             .mapInArrow(_sweep, judged))
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))
