"""Sketch-based summaries for very large data, each in a single scan.

Quantiles come from ``percentile_approx`` (a mergeable Greenwald-Khanna
summary whose rank error is 1/accuracy), distinct counts from HyperLogLog++.
Each task keeps a fixed-size summary per group, so memory does not grow with
the data and skewed groups cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import clean_double

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def _accuracy(rank_error: float) -> int:
    # A tenfold margin under the stated rank error.
    return int(round(10 / rank_error))


def approx_quantile_edges(df: DataFrame, column: str = "age", rank_error: float = 0.01,
                          probs: list[float] = QUARTILES) -> DataFrame:
    """Quantile edges that are values present in the data, within ``rank_error``.

    The edges for 0 and 1 are the exact minimum and maximum.
    """
    v = F.col(column)
    inner = [p for p in probs if 0.0 < p < 1.0]
    row = df.where(v.isNotNull()).agg(
        F.min(v).cast("double").alias("_lo"), F.max(v).cast("double").alias("_hi"),
        F.percentile_approx(v, inner, _accuracy(rank_error)).cast("array<double>").alias("_qs"))
    cells = []
    for p in probs:
        edge = (F.col("_lo") if p == 0.0 else F.col("_hi") if p == 1.0
                else F.col("_qs")[inner.index(p)])
        cells.append(F.struct(F.lit(float(p)).alias("q"), edge.alias("edge")))
    return row.select(F.inline(F.array(*cells)))


def approx_group_medians(df: DataFrame, value: str = "rating", by: str = "category",
                         rank_error: float = 0.01) -> DataFrame:
    """Per present group: the exact count of present values and an approximate median."""
    v = clean_double(F.col(value))
    return (df.where(F.col(by).isNotNull()).select(by, v.alias(value))
            .groupBy(by)
            .agg(F.count(value).alias("n_rated"),
                 F.percentile_approx(value, 0.5, _accuracy(rank_error)).alias("median_rating")))


def approx_distinct_per_group(df: DataFrame, value: str = "customer_id", by: str = "state",
                              relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct count of ``value`` per present group (HyperLogLog++)."""
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.approx_count_distinct(value, relative_error).alias("n_customers")))


def heavy_customers(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all distinct purchases, with their counts.

    Distinct purchases are counted by a two-level aggregation: (customer,
    purchase) pairs, then customers, so a customer with a third of all rows is
    split across tasks by purchase id before its partial counts are combined.
    The per-customer table is checkpointed once; the total is a scalar
    subquery over it, so both read the checkpoint rather than the purchases.
    """
    pairs = purchases.select("customer_id", "purchase_id").dropDuplicates()
    counts = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_purchases")).checkpoint()
    total = counts.agg(F.sum("n_purchases")).scalar()
    return (counts.where(F.col("customer_id").isNotNull()
                         & (F.col("n_purchases") >= F.lit(share) * total))
            .select("customer_id", "n_purchases"))
