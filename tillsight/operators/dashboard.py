"""Datasets behind the dashboard's three pages, and its shared slicers.

Slicers filter the prepared table after preparation, so medians and age edges
stay those of the whole table. Multi-view work (every saved view, every slicer
combination) is pre-aggregated to the four slicer columns first: the large
table is scanned once and only its small slicer cube meets the views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import (MICRO, mean_decimal, mean_int, micro_units, pct,
                                          ratio_round)
from tillsight.operators import reports

SLICERS = ["gender", "category", "season", "customer_tier"]


def kpi_summary(tx: DataFrame) -> DataFrame:
    """One row of headline figures: purchases, revenue, mean order value, mean rating, repeat rate."""
    n = F.count(F.lit(1))
    return tx.agg(
        n.alias("n_transactions"),
        F.sum("amount_usd").alias("total_revenue"),
        mean_int(F.col("amount_usd"), 2).alias("avg_order_value"),
        mean_decimal(F.col("rating"), 2).alias("avg_rating"),
        pct(F.count_if(F.col("customer_tier").isin(*labels.REPEAT_TIERS)), n, 1)
        .alias("repeat_rate_pct"))


def gender_share(tx: DataFrame) -> DataFrame:
    """Revenue and its share per gender."""
    everything = Window.partitionBy()
    return (tx.groupBy("gender").agg(F.sum("amount_usd").alias("total_revenue"))
            .withColumn("share_pct", pct(F.col("total_revenue"),
                                         F.sum("total_revenue").over(everything), 1)))


def category_revenue(tx: DataFrame) -> DataFrame:
    """Revenue and purchase count per category, largest revenue first."""
    return (tx.groupBy("category")
            .agg(F.sum("amount_usd").alias("total_revenue"),
                 F.count("customer_id").alias("n_orders"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


def tier_share(tx: DataFrame) -> DataFrame:
    """Purchase count and share per stored customer tier."""
    return reports._tier_shares(tx, "customer_tier")


def subscription_share(tx: DataFrame, at_least: int | None = None) -> DataFrame:
    """Share and mean spend per subscription flag, optionally among repeat buyers only."""
    if at_least is not None:
        tx = tx.where(F.col("previous_purchases") >= at_least)
    everything = Window.partitionBy()
    return (tx.groupBy("subscribed")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 mean_int(F.col("amount_usd"), 4).alias("avg_spend"))
            .withColumn("share_pct", pct(F.col("n_customers"),
                                         F.sum("n_customers").over(everything), 1))
            .select("subscribed", "n_customers", "share_pct", "avg_spend"))


def age_distribution(tx: DataFrame, by: str = "age_group") -> DataFrame:
    """Purchase count and age range per band."""
    return (tx.groupBy(by)
            .agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                 F.count(F.lit(1)).alias("n_customers"))
            .orderBy(F.col("min_age").asc_nulls_last(), F.col(by).asc_nulls_first()))


def scatter_points(tx: DataFrame, x: str = "age", y: str = "amount_usd") -> DataFrame:
    """Distinct (x, y) points with their multiplicity."""
    return tx.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


def best_sellers(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the most purchases, with their revenue."""
    return (tx.groupBy("item")
            .agg(F.count("customer_id").alias("n_orders"),
                 F.sum("amount_usd").alias("total_revenue"))
            .orderBy(F.col("n_orders").desc(), F.col("item").asc_nulls_first())
            .limit(k))


def category_season_matrix(tx: DataFrame, seasons: dict[str, str] = labels.SEASONS) -> DataFrame:
    """Revenue per category with one column per season; an empty cell is null."""
    return (tx.groupBy("category")
            .pivot("season", list(seasons))
            .agg(F.sum("amount_usd"))
            .withColumnsRenamed(dict(seasons))
            .orderBy(F.col("category").asc_nulls_first()))


def rating_ranking(tx: DataFrame) -> DataFrame:
    """Every item ranked by mean rating."""
    ranking = Window.orderBy(F.col("_m").desc_nulls_last(), F.col("item").asc_nulls_first())
    return (reports._item_ratings(tx)
            .withColumn("item_rank", F.row_number().over(ranking).cast("bigint"))
            .select("item_rank", "item", "avg_rating")
            .orderBy("item_rank"))


def state_revenue_rank(tx: DataFrame) -> DataFrame:
    """Revenue, purchases, distinct customers and mean spend per state, ranked by revenue.

    Distinct customers are counted in two levels ((state, customer) pairs
    first), so the shared walk-in account is reduced per task before any
    shuffle; the ranking window only sees one row per state.
    """
    pairs = (tx.groupBy("state", "customer_id")
             .agg(F.sum("amount_usd").alias("_s"), F.count(F.lit(1)).alias("_n"),
                  F.count("amount_usd").alias("_na")))
    per_state = (pairs.groupBy("state")
                 .agg(F.sum("_s").alias("total_revenue"), F.sum("_n").alias("n_purchases"),
                      F.count("customer_id").alias("n_customers"),
                      ratio_round(F.sum("_s"), F.sum("_na"), 2).alias("avg_spend")))
    ranking = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("state").asc_nulls_first())
    return (per_state.withColumn("revenue_rank", F.row_number().over(ranking).cast("bigint"))
            .select("revenue_rank", "state", "total_revenue", "n_purchases", "n_customers",
                    "avg_spend")
            .orderBy("revenue_rank"))


def payment_method_mix(tx: DataFrame) -> DataFrame:
    """Per category and payment method: purchases, revenue, their shares within the category,
    and the share of those purchases that had a discount.

    The shares are windows over the grouped (category, method) rows only.
    """
    in_category = Window.partitionBy("category")
    grouped = (tx.groupBy("category", "payment_method")
               .agg(F.count(F.lit(1)).alias("n_purchases"),
                    F.sum("amount_usd").alias("total_revenue"),
                    F.count_if(F.col("discount_applied") == labels.YES).alias("_nd")))
    return (grouped
            .select("category", "payment_method", "n_purchases",
                    pct(F.col("n_purchases"), F.sum("n_purchases").over(in_category), 1)
                    .alias("purchase_share_pct"),
                    "total_revenue",
                    pct(F.col("total_revenue"), F.sum("total_revenue").over(in_category), 1)
                    .alias("revenue_share_pct"),
                    pct(F.col("_nd"), F.col("n_purchases"), 1).alias("discounted_pct"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("n_purchases").desc(),
                     F.col("payment_method").asc_nulls_first()))


def season_mix_by_age_band(tx: DataFrame) -> DataFrame:
    """Per age band and season: purchases, revenue and their shares within the band.

    The shares are windows over the grouped (band, season) rows only.
    """
    in_band = Window.partitionBy("age_group")
    grouped = (tx.groupBy("age_group", "season")
               .agg(F.count(F.lit(1)).alias("n_purchases"),
                    F.sum("amount_usd").alias("total_revenue")))
    order = F.array_position(F.array(*[F.lit(b) for b in labels.AGE_BANDS]), F.col("age_group"))
    return (grouped
            .select("age_group", "season", "n_purchases",
                    pct(F.col("n_purchases"), F.sum("n_purchases").over(in_band), 1)
                    .alias("purchase_share_pct"),
                    "total_revenue",
                    pct(F.col("total_revenue"), F.sum("total_revenue").over(in_band), 1)
                    .alias("revenue_share_pct"))
            .orderBy(order.asc_nulls_first(), F.col("season").asc_nulls_first()))


def slicer_condition(column: str, values) -> Column | None:
    """The slicer test for one column: None when the list sets no condition."""
    if values is None:
        return None
    chosen = sorted({v for v in values if v is not None})
    if not list(values):
        return None
    return F.col(column).isin(*chosen) if chosen else F.lit(False)


def apply_slicers(tx: DataFrame, genders=None, categories=None, seasons=None,
                  tiers=None) -> DataFrame:
    """Keep rows whose gender, category, season and stored tier are each in their list."""
    tests = [slicer_condition(c, v) for c, v in
             zip(SLICERS, [genders, categories, seasons, tiers])]
    tests = [t for t in tests if t is not None]
    return tx.where(reduce(lambda a, b: a & b, tests)) if tests else tx


def dataset_coverage(tx: DataFrame) -> DataFrame:
    """Rows and the number of distinct states, categories and items."""
    return tx.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("state").alias("n_states"),
                  F.count_distinct("category").alias("n_categories"),
                  F.count_distinct("item").alias("n_items"))


def shipping_ranking(tx: DataFrame) -> DataFrame:
    """Mean spend and purchase count for every shipping method, highest mean first."""
    return (tx.groupBy("shipping_type")
            .agg(mean_int(F.col("amount_usd"), 4).alias("avg_spend"),
                 F.count("customer_id").alias("n_orders"))
            .orderBy(F.col("avg_spend").desc_nulls_last(), F.col("shipping_type").asc_nulls_first()))


# ---- pre-aggregation to the slicer columns -------------------------------------------

def slicer_partials(tx: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Additive partial measures per slicer combination (and optional extra keys)."""
    rating = F.col("rating")
    return tx.groupBy(*SLICERS, *(extra or [])).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("customer_id").alias("n_ids"),
        F.sum("amount_usd").alias("amount_sum"),
        F.count("amount_usd").alias("amount_n"),
        F.sum(micro_units(rating)).alias("rating_micro"),
        F.count(rating).alias("rating_n"),
        F.count_if(F.col("customer_tier").isin(*labels.REPEAT_TIERS)).alias("n_repeat"))


_ADDITIVE = ["n_rows", "n_ids", "amount_sum", "amount_n", "rating_micro", "rating_n", "n_repeat"]


def sum_partials() -> list[Column]:
    return [F.sum(c).alias(c) for c in _ADDITIVE]


def slicer_cube(tx: DataFrame) -> DataFrame:
    """Revenue and count for all 16 grouping sets of the four slicers.

    A rolled-up column is null and its bit is set in ``grouping_id`` (gender 8,
    category 4, season 2, tier 1). The rows are first reduced to one row per
    slicer combination, so the 16-fold expansion runs over that small table.
    """
    base = tx.groupBy(*SLICERS).agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("s"))
    return (base.cube(*SLICERS)
            .agg(F.grouping_id(*SLICERS).cast("int").alias("grouping_id"),
                 F.sum("n").alias("n_transactions"), F.sum("s").alias("total_revenue")))


def _view_keys(views: DataFrame) -> DataFrame:
    """Each view as the slicer combinations it selects, one row per combination.

    A view with no condition on a column is matched on that column's grouping
    bit instead of on values, so it needs no list of all values.
    """
    cols = {"gender": "genders", "category": "categories", "season": "seasons",
            "customer_tier": "tiers"}
    out = views.select("view_id", *[
        F.when(F.size(F.col(lst)) > 0, F.array_distinct(F.array_compact(F.col(lst)))).alias(c)
        for c, lst in cols.items()])
    bits = {"gender": 8, "category": 4, "season": 2, "customer_tier": 1}
    gid = sum((F.when(F.col(c).isNull(), b).otherwise(0) for c, b in bits.items()), F.lit(0))
    out = out.withColumn("grouping_id", gid.cast("int"))
    for c in cols:
        out = out.withColumn(c, F.explode_outer(F.col(c)))
    # An empty list after dropping nulls selects nothing; explode_outer gave a null: keep
    # such rows out by requiring a value wherever the bit is clear.
    checks = [F.col(c).isNotNull() | ((F.col("grouping_id").bitwiseAND(b)) != 0)
              for c, b in bits.items()]
    return out.where(reduce(lambda a, b: a & b, checks))


def views_against_cube(views: DataFrame, partials: DataFrame) -> DataFrame:
    """Sum the slicer partials that each view selects; views matching nothing get no row."""
    cube = (partials.cube(*SLICERS)
            .agg(F.grouping_id(*SLICERS).cast("int").alias("grouping_id"), *sum_partials()))
    keys = _view_keys(views)
    cond = [keys["grouping_id"] == cube["grouping_id"]] + [
        keys[c].eqNullSafe(cube[c]) for c in SLICERS]
    return (keys.join(cube, cond, "inner").groupBy(keys["view_id"])
            .agg(*sum_partials()))


def saved_view_kpis(tx: DataFrame, views: DataFrame) -> DataFrame:
    """The overview figures of every saved view under its own slicers."""
    totals = views_against_cube(views, slicer_partials(tx))
    joined = views.select("view_id").join(totals, "view_id", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    return joined.select(
        "view_id",
        n.cast("bigint").alias("n_transactions"),
        F.col("amount_sum").cast("bigint").alias("total_revenue"),
        ratio_round(F.col("amount_sum"), F.col("amount_n"), 2).alias("avg_order_value"),
        ratio_round(F.col("rating_micro"), F.col("rating_n") * MICRO, 2).alias("avg_rating"),
        pct(F.col("n_repeat"), F.col("n_rows"), 1).alias("repeat_rate_pct"))


DASHBOARD_DATASETS = {
    "kpi_summary": kpi_summary,
    "gender_share": gender_share,
    "category_revenue": category_revenue,
    "tier_share": tier_share,
    "subscription_share": subscription_share,
    "age_distribution": age_distribution,
    "scatter_points": scatter_points,
    "best_sellers": best_sellers,
    "category_season_matrix": category_season_matrix,
    "rating_ranking": rating_ranking,
    "dataset_coverage": dataset_coverage,
    "shipping_ranking": shipping_ranking,
}
