"""Data-quality rules on raw purchases: validation, catalog conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.small import join_small

RULES = ["no_customer", "bad_amount", "bad_age", "bad_rating", "bad_previous", "bad_frequency",
         "unknown_item", "flag_mismatch"]


def _with_known_item(df: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select("item", F.lit(True).alias("_known")).dropDuplicates(["item"])
    return join_small(df, known, "item", "left")


def rule_checks(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """The input rows with ``_broken``: the array of rule codes each row breaks."""
    rating = F.col("rating")
    age, amount, prev = F.col("age"), F.col("amount_usd"), F.col("previous_purchases")
    mapped = F.coalesce(F.col("purchase_frequency").isin(*labels.FREQUENCY_DAYS), F.lit(False))
    same_flags = F.coalesce(F.col("promo_code_used") == F.col("discount_applied"), F.lit(False))
    tests = {
        "no_customer": F.col("customer_id").isNull(),
        "bad_amount": amount.isNull() | (amount <= 0),
        "bad_age": age.isNull() | ~age.between(1, 110),
        "bad_rating": F.isnan(rating) | (rating.isNotNull() & ~rating.between(1.0, 5.0)),
        "bad_previous": prev.isNull() | (prev < 1),
        "bad_frequency": ~mapped,
        "unknown_item": F.col("_known").isNull(),
        "flag_mismatch": ~same_flags,
    }
    checked = _with_known_item(df, catalog)
    broken = F.filter(F.array(*[F.when(t, F.lit(code)) for code, t in tests.items()]),
                      lambda x: x.isNotNull())
    return checked.withColumn("_broken", broken).drop("_known")


def purchase_violations(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (purchase row, broken rule)."""
    return rule_checks(df, catalog).select("purchase_id", F.explode("_broken").alias("reason"))


def split_valid(df: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that break no rule, and one row per (row, broken rule) for quarantine."""
    checked = rule_checks(df, catalog)
    passed = checked.where(F.size("_broken") == 0).drop("_broken")
    failed = checked.where(F.size("_broken") > 0).select(
        "*", F.explode("_broken").alias("reason")).drop("_broken")
    return passed, failed


def catalog_conformance(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (item, category) pairs that are not a row of the item master, with counts."""
    pairs = df.groupBy("item", "category").agg(F.count(F.lit(1)).alias("n"))
    master = catalog.select("item", F.col("category").alias("_cat"), F.lit(True).alias("_known"))
    joined = join_small(pairs, master, "item", "left")
    matched = F.col("_known").isNotNull() & F.coalesce(F.col("category") == F.col("_cat"),
                                                       F.lit(False))
    return (joined.where(~matched)
            .select("item", "category",
                    F.when(F.col("_known").isNull(), "unknown_item").otherwise("category_mismatch")
                    .alias("issue"), "n"))
