"""The cleaning pipeline: raw purchases to the 20-column analysis table.

Fitting (category medians, age quartile edges) runs first, over values that one pass
has counted; the results enter the plan as broadcast rows and literals, so the
transformation of the rows themselves is one map-only stage with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import clean_double
from tillsight.functions.quantiles import group_quantiles
from tillsight.functions.small import join_small, local_if_small
from tillsight.operators import cleaning, features
from tillsight.schema import transaction_columns

log = logging.getLogger(__name__)


def prepare_transactions(raw: DataFrame, time_column: str = "received_at") -> DataFrame:
    """Impute ratings, drop the promo flag, add age band, frequency in days and tier.

    One output row per input row, repeats kept, text untouched. A missing (or
    NaN) rating takes its category's exact median; the age band comes from the
    exact quartile edges of all present ages (the job fails if two are equal).
    """
    raw = raw.withColumn("rating", clean_double(F.col("rating")))
    # Each row counts an age or a rating of a category. Its other columns are null, which the fits leave out.
    counts = local_if_small(raw.groupingSets([["age"], ["category", "rating"]], "age", "category", "rating")
                            .agg(F.count(F.lit(1)).alias("n_rows")))
    fitted_on, weight = (raw, None) if counts is None else (counts, "n_rows")
    edges = features.fit_quantile_edges(fitted_on, "age", features.QUARTILES, weight)
    tx = cleaning.impute_group_median(raw, "rating", "category", fitted_on, weight)
    tx = cleaning.drop_redundant(tx, "promo_code_used")
    tx = features.quantile_bins(tx, "age", labels.AGE_BANDS, "age_group", edges)
    tx = features.frequency_in_days(tx)
    tx = features.loyalty_tier(tx, "previous_purchases", "customer_tier", rule="feature")
    return tx.select(*transaction_columns(time_column))


def prepare_uploads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepare every uploaded file as a data set of its own, and list those that cannot be.

    ``rows`` are parsed purchase rows with their ``upload_id``. The rules are those of
    :func:`prepare_transactions`, with medians and age edges fitted for all uploads at once. An upload
    whose ages have equal edges is left out and listed as (upload_id, reason); one without ages gets no bands.
    """
    rows = rows.withColumn("rating", clean_double(F.col("rating")))
    edges = group_quantiles(rows, "age", ["upload_id"], features.QUARTILES, "_edges").checkpoint()
    fit = F.size(F.array_distinct("_edges")) == len(features.QUARTILES)
    left_out = edges.where(~fit).select("upload_id", F.concat(
        F.lit("equal age edges: "), F.array_join(F.col("_edges").cast("array<string>"), ", ")).alias("reason"))
    tx = join_small(cleaning.impute_group_median(rows, "rating", ["upload_id", "category"]), edges, "upload_id", "left")
    tx = tx.where(F.col("_edges").isNull() | fit)
    band = F.when(F.col("age").isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels.AGE_BANDS[:-1]):
        band = band.when(F.col("age") <= F.col("_edges")[i + 1], label)
    tx = cleaning.drop_redundant(tx.withColumn("age_group", band.otherwise(labels.AGE_BANDS[-1])), "promo_code_used")
    tx = features.loyalty_tier(features.frequency_in_days(tx), "previous_purchases", "customer_tier", rule="feature")
    kept = [c for c in transaction_columns() if c in tx.columns]
    return tx.select("upload_id", "line_no", *kept), left_out


def shape(df: DataFrame) -> tuple[int, int]:
    """Row and column count."""
    return df.count(), len(df.columns)


def log_shape(label: str, df: DataFrame) -> tuple[int, int]:
    rows, cols = shape(df)
    log.info("%s: %d rows, %d columns", label, rows, cols)
    return rows, cols
