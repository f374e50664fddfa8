"""Feature engineering: quantile bands, label-to-number maps and loyalty tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.quantiles import exact_quantiles

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def fit_quantile_edges(df: DataFrame, column: str, probs: list[float] = QUARTILES,
                       weight: str | None = None) -> list[float]:
    """Exact interpolated quantile edges of ``column``, all None without values; fails if two are equal.

    ``weight`` names the column that says how many rows a row stands for, if not one.
    """
    edges = exact_quantiles(df, [column], probs, weight=weight)[column]
    if any(e is None for e in edges):
        return edges
    if len(set(edges)) < len(edges):
        raise ValueError(f"quantile edges of {column} are not unique: {edges}")
    return edges


def quantile_bins(df: DataFrame, column: str, band_labels: list[str], out: str,
                  edges: list[float] | None = None) -> DataFrame:
    """Label each row with its quantile band, right-closed with the minimum included.

    With edges e0..ek, a value up to e1 gets the first label, up to e2 the
    second, and so on; null stays null. Edges are fitted on ``df`` unless given.
    """
    if edges is None:
        probs = [i / len(band_labels) for i in range(len(band_labels) + 1)]
        edges = fit_quantile_edges(df, column, probs)
    if edges[0] is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    v = F.col(column)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for label, upper in zip(band_labels[:-1], edges[1:-1]):
        expr = expr.when(v <= F.lit(float(upper)), label)
    return df.withColumn(out, expr.otherwise(band_labels[-1]))


def map_values(df: DataFrame, column: str, mapping: dict, out: str) -> DataFrame:
    """Exact-match dictionary lookup; anything unlisted becomes null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return df.withColumn(out, F.try_element_at(F.create_map(*pairs), F.col(column)))


def frequency_in_days(df: DataFrame, column: str = "purchase_frequency",
                      out: str = "purchase_frequency_days") -> DataFrame:
    """Purchase frequency label to days between purchases."""
    return df.withColumn(out, labels.frequency_days(F.col(column)))


def loyalty_tier(df: DataFrame, column: str = "previous_purchases", out: str = "customer_tier",
                 rule: str = "feature") -> DataFrame:
    """Customer tier from the count of earlier purchases, by the feature or the report rule."""
    tier = {"feature": labels.feature_tier, "report": labels.report_tier}[rule]
    return df.withColumn(out, tier(F.col(column)))
