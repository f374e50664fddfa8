"""Every dashboard dataset for every saved view, from one scan of the prepared table.

The prepared rows are first reduced to additive partial measures at the finest
grain any dataset needs (the four slicers plus subscription flag, age band,
item and shipping method). That table is bounded by the label vocabularies,
not by the data, and is checkpointed once. Each dataset then rolls it up to
its own keys under all 16 slicer grouping sets and meets the saved views
through an equi-join on (grouping bits, slicer values), so no view ever scans
or filters the transaction rows itself. Views that choose the same slicer
values have the same figures, which are computed once and then given to each of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import MICRO, micro_units, pct, ratio_round
from tillsight.functions.small import broadcast_if_small, join_small
from tillsight.operators.dashboard import SLICERS, _view_keys

FINE_KEYS = SLICERS + ["subscribed", "age_group", "item", "shipping_type"]
ADDITIVE = ["n_rows", "n_ids", "amount_sum", "amount_n", "rating_micro", "rating_n", "n_repeat"]
BITS = {"gender": 8, "category": 4, "season": 2, "customer_tier": 1}

# (page, dataset, keys): the visuals of the overview, customer and product pages.
PAGES = [
    ("overview", "kpi_summary", []),
    ("overview", "gender_share", ["gender"]),
    ("overview", "category_revenue", ["category"]),
    ("customers", "tier_share", ["customer_tier"]),
    ("customers", "subscription_share", ["subscribed"]),
    ("customers", "age_distribution", ["age_group"]),
    ("products", "best_sellers", ["item"]),
    ("products", "category_season_matrix", ["category", "season"]),
    ("products", "rating_ranking", ["item"]),
    ("products", "shipping_ranking", ["shipping_type"]),
]

# The page that shows the scatter points.
SCATTER_PAGE = "customers"

OUTPUT = ("view_id bigint, page string, dataset string, key1 string, key2 string, "
          "n_rows bigint, n_orders bigint, total_revenue bigint, value double, "
          "share_pct double, item_rank bigint, min_age bigint, max_age bigint")


def fine_partials(tx: DataFrame) -> DataFrame:
    """Additive measures per finest key combination (plus age range)."""
    rating = F.col("rating")
    return tx.groupBy(*FINE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("customer_id").alias("n_ids"),
        F.sum("amount_usd").alias("amount_sum"), F.count("amount_usd").alias("amount_n"),
        F.sum(micro_units(rating)).alias("rating_micro"), F.count(rating).alias("rating_n"),
        F.count_if(F.col("customer_tier").isin(*labels.REPEAT_TIERS)).alias("n_repeat"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ADDITIVE] + [F.min("min_age").alias("min_age"),
                                                   F.max("max_age").alias("max_age")]


def _mean(total: str, n: str, places: int, mode: str = "half_up", scale: int = 1) -> Column:
    return ratio_round(F.col(total), F.col(n) * scale, places, mode)


def _dataset_rows(fine: DataFrame) -> DataFrame:
    """The fine partials once per dataset, keyed by (page, dataset, key1, key2)."""
    specs = []
    for page, dataset, dims in PAGES:
        k = [F.col(d).cast("string") for d in dims] + [F.lit(None).cast("string")] * (2 - len(dims))
        specs.append(F.struct(F.lit(page).alias("page"), F.lit(dataset).alias("dataset"),
                              k[0].alias("key1"), k[1].alias("key2")))
    return fine.select(*SLICERS, *ADDITIVE, "min_age", "max_age",
                       F.explode(F.array(*specs)).alias("ds")).select(
        *SLICERS, "ds.*", *ADDITIVE, "min_age", "max_age")


def alike_views(views: DataFrame) -> DataFrame:
    """Every view with ``first_id``, the smallest id among the views that choose the same slicer values."""
    chosen = [F.when(F.size(c) > 0, F.array_sort(F.array_distinct(F.array_compact(c))))
              for c in ("genders", "categories", "seasons", "tiers")]
    return views.withColumn("first_id", F.min("view_id").over(Window.partitionBy(*chosen)))


def _for_each_view(build, views: DataFrame) -> DataFrame:
    """The rows that ``build`` returns for views, built once for all that are alike."""
    alike = alike_views(views).checkpoint()
    rows = build(alike.where("view_id = first_id").drop("first_id"))
    ids = alike.select("view_id", "first_id")
    return join_small(rows.withColumnRenamed("view_id", "first_id"), ids, "first_id", "inner").select(*rows.columns)


def view_scatter(tx: DataFrame, views: DataFrame) -> DataFrame:
    """Age against amount for every saved view: ``view_id``, ``age``, ``amount_usd``, ``n``.

    The rows are counted once per point and slicer value before they meet the views.
    """
    return _for_each_view(lambda different: _scatter(tx, different), views)


def _scatter(tx: DataFrame, views: DataFrame) -> DataFrame:
    points = ["age", "amount_usd"]
    cells = tx.groupBy(*SLICERS, *points).agg(F.count(F.lit(1)).alias("n"))
    sets = [list(s) + points for r in range(len(SLICERS) + 1) for s in combinations(SLICERS, r)]
    gid = reduce(lambda a, b: a + b, [F.grouping(c) * BITS[c] for c in SLICERS])
    cube = cells.groupingSets(sets, *SLICERS, *points).agg(gid.cast("int").alias("grouping_id"), F.sum("n").alias("n"))
    # A point's rows lie in one task when they meet the views, so the sums need no further shuffle.
    cube = cube.repartition(*points)
    keys = _view_keys(views)
    local = broadcast_if_small(keys)
    keys = keys if local is None else local
    cond = [keys["grouping_id"] == cube["grouping_id"]] + [keys[c].eqNullSafe(cube[c]) for c in SLICERS]
    return cube.join(keys, cond).groupBy("view_id", *points).agg(F.sum("n").alias("n"))


def scatter_rows(tx: DataFrame, views: DataFrame) -> DataFrame:
    """The scatter points as rows of the dashboard's table (see ``OUTPUT``)."""
    points = view_scatter(tx, views)
    filled = {"page": F.lit(SCATTER_PAGE), "dataset": F.lit("scatter_points"), "key1": F.col("age").cast("string"),
              "key2": F.col("amount_usd").cast("string"), "n_rows": F.col("n"), "view_id": F.col("view_id")}
    return points.select(*[filled.get(name, F.lit(None)).cast(kind).alias(name)
                           for name, kind in (c.split() for c in OUTPUT.split(", "))])


def view_datasets(tx: DataFrame, views: DataFrame) -> DataFrame:
    """All dashboard datasets of all saved views, in one long table (see ``OUTPUT``).

    One plan serves every dataset: the fine partials are replicated once per
    dataset under a (dataset, key1, key2) key, rolled up over the 16 slicer
    grouping sets, joined to the views and summed per view and key; shares and
    rankings are then windows over each view's few rows of one dataset.
    """
    return _for_each_view(lambda different: _datasets(tx, different), views)


def _datasets(tx: DataFrame, views: DataFrame) -> DataFrame:
    fine = fine_partials(tx).checkpoint()
    keys = _view_keys(views)
    dataset_keys = ["page", "dataset", "key1", "key2"]
    base = _dataset_rows(fine).groupBy(*SLICERS, *dataset_keys).agg(*_sums())
    sets = [list(s) + dataset_keys for r in range(len(SLICERS) + 1)
            for s in combinations(SLICERS, r)]
    gid = reduce(lambda a, b: a + b, [F.grouping(c) * BITS[c] for c in SLICERS])
    cube = base.groupingSets(sets, *SLICERS, *dataset_keys).agg(
        gid.cast("int").alias("grouping_id"), *_sums())
    cond = [keys["grouping_id"] == cube["grouping_id"]] + [keys[c].eqNullSafe(cube[c])
                                                          for c in SLICERS]
    per_view = (keys.join(cube, cond)
                .groupBy(keys["view_id"], *[cube[c] for c in dataset_keys]).agg(*_sums()))
    # Every view has an overview row, even one that matches no purchase.
    overview = (views.select("view_id", F.lit("overview").alias("page"),
                             F.lit("kpi_summary").alias("dataset"))
                .join(per_view.where(F.col("dataset") == "kpi_summary"),
                      ["view_id", "page", "dataset"], "left"))
    per_view = overview.unionByName(per_view.where(F.col("dataset") != "kpi_summary"))

    ds = F.col("dataset")
    in_dataset = Window.partitionBy("view_id", "dataset")
    rating_mean = F.try_divide(F.col("rating_micro").cast("double"),
                               F.col("rating_n") * float(MICRO))
    rank_key = (F.when(ds == "best_sellers", F.col("n_ids").cast("double"))
                .when(ds == "rating_ranking", rating_mean))
    ranking = in_dataset.orderBy(rank_key.desc_nulls_last(), F.col("key1").asc_nulls_first())
    value = (F.when(ds == "kpi_summary", _mean("amount_sum", "amount_n", 2))
             .when(ds.isin("subscription_share", "shipping_ranking"),
                   _mean("amount_sum", "amount_n", 4))
             .when(ds == "rating_ranking",
                   _mean("rating_micro", "rating_n", 2, "half_even", MICRO)))
    share = (F.when(ds == "kpi_summary", pct(F.col("n_repeat"), F.col("n_rows"), 1))
             .when(ds == "gender_share",
                   pct(F.col("amount_sum"), F.sum("amount_sum").over(in_dataset), 1))
             .when(ds.isin("tier_share", "subscription_share"),
                   pct(F.col("n_rows"), F.sum("n_rows").over(in_dataset), 1)))
    ranked = ds.isin("best_sellers", "rating_ranking")
    out = per_view.select(
        "view_id", "page", "dataset", "key1", "key2",
        F.when(ds == "kpi_summary", F.coalesce("n_rows", F.lit(0))).otherwise(F.col("n_rows"))
        .cast("bigint").alias("n_rows"),
        F.col("n_ids").cast("bigint").alias("n_orders"),
        F.col("amount_sum").cast("bigint").alias("total_revenue"),
        value.alias("value"), share.alias("share_pct"),
        F.when(ranked, F.row_number().over(ranking)).cast("bigint").alias("item_rank"),
        F.when(ds == "age_distribution", F.col("min_age")).cast("bigint").alias("min_age"),
        F.when(ds == "age_distribution", F.col("max_age")).cast("bigint").alias("max_age"))
    keep = ((ds != "best_sellers") | (F.col("item_rank") <= 10)) & (
        (ds != "category_season_matrix") | F.col("key2").isin(*labels.SEASONS))
    return out.where(keep)
