"""Exact quantiles and group medians that stay bounded at any data size.

Spark's ``percentile`` keeps one counter per distinct value in a single
aggregation buffer; that is tiny for ages or ratings but unbounded for ids or
amounts. ``exact_quantiles`` first measures the distinct count of each column
and uses ``percentile`` only where that count is small. Otherwise it finds the
order statistics by narrowing: each pass counts the values in value buckets,
keeps the bucket holding the wanted rank and repeats inside it, so every pass
is one scan with a small aggregate and the driver only ever sees bucket counts.

``group_median`` compresses a group into (value, count) pairs, ranks them with
a window per group and picks the middle order statistics, so a group that holds
a third of all rows costs only its number of distinct values.

Both also take rows that are counted already: ``weight`` then names the column
that says how many rows each one stands for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SMALL_DISTINCT = 50_000
BUCKETS = 1024


def interpolate(lo_value: float, hi_value: float, pos: float) -> float:
    """Linear interpolation between neighbouring order statistics, as ``percentile`` does it."""
    lower, higher = math.floor(pos), math.ceil(pos)
    if lower == higher or lo_value == hi_value:
        return float(lo_value)
    return (higher - pos) * float(lo_value) + (pos - lower) * float(hi_value)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    small_distinct: int = SMALL_DISTINCT, buckets: int = BUCKETS,
                    weight: str | None = None) -> dict[str, list[float | None]]:
    """Quantiles by linear interpolation (position q·(n−1) from 0) of each column.

    Nulls are left out; the caller turns NaN into null first. Returns, per
    column, one value per probability (all None for an empty column).
    """
    stats_exprs, each = [], _rows(weight)
    for i, c in enumerate(columns):
        v = F.col(c)
        stats_exprs += [F.sum(F.when(v.isNotNull(), each)).alias(f"n{i}"), F.approx_count_distinct(v, 0.05).alias(f"d{i}")]
    stats = df.agg(*stats_exprs).first()
    out: dict[str, list[float | None]] = {}
    small = [c for i, c in enumerate(columns)
             if stats[f"n{i}"] and stats[f"d{i}"] <= small_distinct]
    if small:
        row = df.agg(*[F.percentile(F.col(c), probs, each).alias(c) for c in small]).first()
        for c in small:
            out[c] = [float(x) for x in row[c]]
    wide = {}
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        if not n:
            out[c] = [None] * len(probs)
        elif c not in out:
            wide[c] = {r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    values = order_statistics(df, wide, buckets, weight)
    for i, c in enumerate(columns):
        if c in wide:
            places = [p * (stats[f"n{i}"] - 1) for p in probs]
            out[c] = [interpolate(values[c][math.floor(x)], values[c][math.ceil(x)], x) for x in places]
    return out


def _rows(weight: str | None):
    """How many rows a row stands for."""
    return F.lit(1) if weight is None else F.col(weight)


def order_statistics(df: DataFrame, ranks: dict[str, set[int]], buckets: int = BUCKETS,
                     weight: str | None = None) -> dict[str, dict[int, float]]:
    """The values at the wanted 0-based ranks of the non-null values of each column.

    All columns are narrowed in the same passes: a pass counts the values of every open
    interval in up to ``buckets`` steps and keeps the step that holds the rank, until
    it has a single value. The driver only sees one row per step.
    """
    ends = df.agg(*[f(F.col(f"`{c}`")).alias(f"{name}{i}") for i, c in enumerate(ranks)
                    for name, f in (("min", F.min), ("max", F.max))]).first() if ranks else {}
    pending = {(c, r): (ends[f"min{i}"], ends[f"max{i}"], 0) for i, (c, wanted) in enumerate(ranks.items()) for r in wanted}
    found: dict[str, dict[int, float]] = {c: {} for c in ranks}
    while pending:
        intervals = sorted({(c, lo, hi) for (c, _), (lo, hi, _) in pending.items()})
        steps = F.filter(F.array(*[_step(df, i, *interval, buckets) for i, interval in enumerate(intervals)]),
                         lambda t: t.isNotNull())
        cells: dict[int, list] = {}
        for r in (df.select(_rows(weight).alias("rows"), F.explode(steps).alias("t")).groupBy("t.i", "t.b")
                  .agg(F.sum("rows").alias("n"), F.min("t.whole"), F.max("t.whole"), F.min("t.real"), F.max("t.real"))
                  .orderBy("i", "b").collect()):
            lo, hi = (r[3], r[4]) if r[3] is not None else (r[5], r[6])
            cells.setdefault(r["i"], []).append((r["n"], lo, hi))
        for (c, rank), (lo, hi, below) in list(pending.items()):
            for n, first, last in cells[intervals.index((c, lo, hi))]:
                if below + n > rank:
                    break
                below += n
            if first == last:
                found[c][rank] = first
                del pending[c, rank]
            else:
                pending[c, rank] = (first, last, below)
    return found


def _step(df: DataFrame, i: int, column: str, lo, hi, buckets: int):
    """Which step of the interval ``lo`` to ``hi`` holds a row's value, null if none does."""
    v = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, T.IntegralType):
        width = max(1, -(-(hi - lo + 1) // buckets))
        step = F.call_function("div", v.cast("decimal(38,0)") - F.lit(lo), F.lit(width)).cast("bigint")
        values = (v.cast("bigint").alias("whole"), F.lit(None).cast("double").alias("real"))
    else:
        v, width = v.cast("double"), (float(hi) - float(lo)) / buckets
        step = F.floor((v - F.lit(float(lo))) / F.lit(width)).cast("bigint") if width > 0 else F.lit(0).cast("bigint")
        step = F.when(v >= F.lit(float(hi)), F.lit(buckets).cast("bigint")).otherwise(step)
        values = (F.lit(None).cast("bigint").alias("whole"), v.alias("real"))
    return F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), F.struct(F.lit(i).alias("i"), step.alias("b"), *values))


def group_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float], out: str = "quantiles") -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated as by :func:`exact_quantiles`.

    Returns the group columns and an array with one value per probability. Nulls
    in ``value`` are left out; groups without values are absent. A group costs as many rows as it
    has different values, however many rows it holds.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*by)
    upto = F.sum("_c").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("*", upto.alias("_upto"), F.sum("_c").over(group).alias("_n"))
    at = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    value_at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    both = ranked.groupBy(*by).agg(F.first("_n").alias("_n"), *[
        value_at(side(x)).alias(f"_{name}{i}") for i, x in enumerate(at) for name, side in (("lo", F.floor), ("hi", F.ceil))])

    def between(i: int, x):
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        return F.when((F.floor(x) == F.ceil(x)) | (lo == hi), lo).otherwise((F.ceil(x) - x) * lo + (x - F.floor(x)) * hi)
    return both.select(*by, F.array(*[between(i, x) for i, x in enumerate(at)]).alias(out))


def group_median(df: DataFrame, value: str, by: list[str] | str,
                 out: str = "median", weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for even counts.

    Nulls in ``value`` are left out; groups without values are absent. Returns
    the group columns, ``n`` (the count of values) and ``out``.
    """
    by = [by] if isinstance(by, str) else list(by)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("_v")).agg(F.sum(_rows(weight)).alias("_c"))
    running = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*by)))
    low_rank = F.call_function("div", F.col("_n") - 1, F.lit(2))
    high_rank = F.call_function("div", F.col("_n"), F.lit(2))
    return (ranked.groupBy(*by)
            .agg(F.first("_n").alias("n"),
                 F.min(F.when(F.col("_cum") > low_rank, F.col("_v"))).alias("_a"),
                 F.min(F.when(F.col("_cum") > high_rank, F.col("_v"))).alias("_b"))
            .select(*by, "n", ((F.col("_a") + F.col("_b")) / 2).alias(out)))
