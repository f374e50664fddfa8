"""The ten business questions and the discount uplift, over the prepared transaction table.

Each one is a grouped aggregate with map-side partial aggregation; ranking
windows and shares run over the grouped rows only, never over transactions.
Every sort ends on the group key so that ties have one answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import mean_decimal, mean_int, mean_raw, pct


def revenue_by_gender(tx: DataFrame) -> DataFrame:
    """Revenue, purchase count and mean spend per gender."""
    return tx.groupBy("gender").agg(
        F.sum("amount_usd").alias("total_revenue"),
        F.count("customer_id").alias("n_customers"),
        mean_int(F.col("amount_usd"), 4).alias("avg_spend"))


def discounted_high_spenders(tx: DataFrame) -> DataFrame:
    """Discounted purchases whose amount is at least the mean amount over all purchases."""
    threshold = tx.select(F.avg("amount_usd")).scalar()  # an uncorrelated scalar subquery
    return (tx.where((F.col("discount_applied") == labels.YES)
                     & (F.col("amount_usd") >= threshold))
            .select("customer_id", "amount_usd", "category", "item"))


def _item_ratings(tx: DataFrame) -> DataFrame:
    return tx.groupBy("item").agg(
        mean_raw(F.col("rating")).alias("_m"),
        mean_decimal(F.col("rating"), 2, "half_even").alias("avg_rating"),
        F.count("customer_id").alias("n_buyers"))


def top_rated_items(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the highest mean rating (imputed ratings count)."""
    return (_item_ratings(tx)
            .orderBy(F.col("_m").desc_nulls_last(), F.col("item").asc_nulls_first())
            .limit(k).select("item", "avg_rating", "n_buyers"))


def spend_by_shipping(tx: DataFrame, methods=labels.STANDARD_AND_EXPRESS) -> DataFrame:
    """Mean spend and purchase count for the listed shipping methods only."""
    return (tx.where(F.col("shipping_type").isin(*methods)).groupBy("shipping_type")
            .agg(mean_int(F.col("amount_usd"), 4).alias("avg_spend"),
                 F.count("customer_id").alias("n_orders")))


def subscription_comparison(tx: DataFrame) -> DataFrame:
    """Subscribers against non-subscribers: count, mean spend, revenue, mean rating."""
    return (tx.groupBy("subscribed")
            .agg(F.count("customer_id").alias("n_customers"),
                 mean_int(F.col("amount_usd"), 4).alias("avg_spend"),
                 F.sum("amount_usd").alias("total_revenue"),
                 mean_decimal(F.col("rating"), 2, "half_even").alias("avg_rating"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("subscribed").asc_nulls_first()))


def top_discounted_items(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the highest share of discounted purchases, by the rounded share."""
    return (tx.groupBy("item")
            .agg(pct(F.count_if(F.col("discount_applied") == labels.YES), F.count(F.lit(1)), 2)
                 .alias("discount_rate_pct"))
            .orderBy(F.col("discount_rate_pct").desc_nulls_last(), F.col("item").asc_nulls_first())
            .limit(k))


def _tier_shares(tx: DataFrame, tier: str) -> DataFrame:
    everything = Window.partitionBy()
    return (tx.groupBy(F.col(tier).alias("customer_tier"))
            .agg(F.count(F.lit(1)).alias("n_customers"))
            .withColumn("share_pct", pct(F.col("n_customers"),
                                         F.sum("n_customers").over(everything), 1))
            .orderBy(F.col("n_customers").desc(), F.col("customer_tier").asc_nulls_first()))


def tier_distribution(tx: DataFrame) -> DataFrame:
    """Count and share per tier, with the tier derived again by the report's own rule."""
    return _tier_shares(tx.withColumn("_tier", labels.report_tier(F.col("previous_purchases"))),
                        "_tier")


def top_items_per_category(tx: DataFrame, k: int = 3) -> DataFrame:
    """Up to k best-selling items per category by purchase count."""
    ranking = Window.partitionBy("category").orderBy(F.col("n_orders").desc(),
                                                     F.col("item").asc_nulls_first())
    return (tx.groupBy("category", "item").agg(F.count("customer_id").alias("n_orders"))
            .withColumn("item_rank", F.row_number().over(ranking))
            .where(F.col("item_rank") <= k)
            .select(F.col("item_rank").cast("bigint").alias("item_rank"), "category", "item",
                    "n_orders")
            .orderBy(F.col("category").asc_nulls_first(), "item_rank"))


def repeat_buyer_subscription(tx: DataFrame, more_than: int = 5) -> DataFrame:
    """Among purchases with more than ``more_than`` earlier purchases, count and mean per flag."""
    return (tx.where(F.col("previous_purchases") > more_than).groupBy("subscribed")
            .agg(F.count("customer_id").alias("n_customers"),
                 mean_int(F.col("previous_purchases"), 4).alias("avg_previous_purchases")))


def revenue_by_age_group(tx: DataFrame) -> DataFrame:
    """Revenue, purchase count and mean spend per age quartile band."""
    return (tx.groupBy("age_group")
            .agg(F.sum("amount_usd").alias("total_revenue"),
                 F.count("customer_id").alias("n_customers"),
                 mean_int(F.col("amount_usd"), 4).alias("avg_spend"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("age_group").asc_nulls_first()))


def discount_uplift(tx: DataFrame) -> DataFrame:
    """Mean spend with and without a discount per category and season, and the uplift.

    Purchases whose discount flag is missing count on neither side. The uplift
    is the percentage by which the discounted mean exceeds the full-price mean,
    computed from the integer sums and counts, so it is exact before rounding.
    """
    disc = F.col("discount_applied") == labels.YES
    full = F.col("discount_applied") == labels.NO
    amount = F.col("amount_usd")
    grouped = (tx.groupBy("category", "season")
               .agg(F.count_if(disc).alias("n_discounted"),
                    mean_int(F.when(disc, amount), 2).alias("avg_spend_discounted"),
                    F.sum(F.when(disc, amount)).alias("_sd"),
                    F.count(F.when(disc, amount)).alias("_nd"),
                    F.count_if(full).alias("n_full_price"),
                    mean_int(F.when(full, amount), 2).alias("avg_spend_full_price"),
                    F.sum(F.when(full, amount)).alias("_sf"),
                    F.count(F.when(full, amount)).alias("_nf")))
    big = "decimal(38,0)"
    gap = F.col("_sd").cast(big) * F.col("_nf") - F.col("_sf").cast(big) * F.col("_nd")
    base = F.col("_sf").cast(big) * F.col("_nd")
    return (grouped.select("category", "season", "n_discounted", "avg_spend_discounted",
                           "n_full_price", "avg_spend_full_price",
                           F.when(F.col("_nd") > 0, pct(gap, base, 1)).alias("uplift_pct"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("season").asc_nulls_first()))


BUSINESS_QUERIES = {
    "revenue_by_gender": revenue_by_gender,
    "discounted_high_spenders": discounted_high_spenders,
    "top_rated_items": top_rated_items,
    "spend_by_shipping": spend_by_shipping,
    "subscription_comparison": subscription_comparison,
    "top_discounted_items": top_discounted_items,
    "tier_distribution": tier_distribution,
    "top_items_per_category": top_items_per_category,
    "repeat_buyer_subscription": repeat_buyer_subscription,
    "revenue_by_age_group": revenue_by_age_group,
}
