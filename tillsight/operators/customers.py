"""What customers are worth and what they do next: scores, overdue buyers, items bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import clean_double
from tillsight.functions.quantiles import order_statistics
from tillsight.functions.small import join_small
from tillsight.operators import features
from tillsight.operators.history import MICROS_PER_DAY, dedupe_purchases


def last_purchases(purchases: DataFrame) -> DataFrame:
    """Each customer's last purchase: greatest purchased_at, ties to the greater purchase id."""
    latest = Window.partitionBy("customer_id").orderBy(F.desc("purchased_at"), F.desc("purchase_id"))
    return (purchases.where("customer_id is not null")
            .select("customer_id", "purchased_at", "purchase_id", "previous_purchases", "category", "purchase_frequency")
            .withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth"))


def customers_by_delay(purchases: DataFrame) -> DataFrame:
    """One row per customer with a declared frequency: tier, category and days overdue (0 or less if not).

    Time runs up to the latest purchase of the table, in days of 24 hours.
    """
    now = purchases.agg(F.max(F.unix_micros("purchased_at")).alias("now"))
    days = labels.frequency_days(F.col("purchase_frequency"))
    passed = (F.col("now") - F.unix_micros("purchased_at")) / MICROS_PER_DAY
    return (last_purchases(purchases).where(days.isNotNull()).join(F.broadcast(now))
            .select("customer_id", labels.feature_tier(F.col("previous_purchases")).alias("customer_tier"),
                    "category", (passed - days).alias("days_overdue")))


def overdue_counts(delays: DataFrame) -> DataFrame:
    """Customers and overdue customers per tier and category of the last purchase."""
    return delays.groupBy("customer_tier", "category").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("days_overdue") > 0).alias("n_overdue"))


def item_affinity(purchases: DataFrame) -> DataFrame:
    """Pairs of items that the same customers buy, with shared buyers and lift.

    A customer counts once per item, so the pairs of one customer are bounded by
    the number of items on sale, however much they buy.
    """
    bought = (purchases.select("customer_id", F.trim("item").alias("item")).dropna()
              .groupBy("customer_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    later = F.transform("items", lambda x, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias("item_a"), y.alias("item_b"))))
    both = (bought.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.item_a", "pair.item_b")
            .agg(F.count(F.lit(1)).alias("n_both")))
    single = bought.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = bought.agg(F.count(F.lit(1)).alias("n_all"))
    return (both.join(single.toDF("item_a", "n_a"), "item_a").join(single.toDF("item_b", "n_b"), "item_b")
            .join(F.broadcast(total))
            .select("item_a", "item_b", "n_both", "n_a", "n_b",
                    (F.col("n_both").cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift")))


#: Candidates for recommendation that one task adds up, roughly.
TASK_CANDIDATES = 2_000_000


def recommend_items(purchases: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` active items per customer that they have not bought, by what buyers of the same items bought.

    Items i and j are as similar as the buyers they share, over the root of the product of their
    buyers. An item scores the sum of its similarities to all items the customer bought,
    rounded to 6 decimals; ties go to the item that comes first. Only the gathered items of each
    customer are dealt out for scoring. Their many candidates are made, added up and ranked in place, in as many
    tasks as keep them few per task. The shared walk-in account weighs no more than the items on sale.
    """
    items = catalog.select("item", "active")
    bought = (join_small(purchases.select("customer_id", F.trim("item").alias("item")).dropna(), items, "item", "inner")
              .groupBy("customer_id").agg(F.array_sort(F.collect_set("item")).alias("items")).checkpoint())
    pairs = (bought.select(F.explode("items").alias("item"), "items").select("item", F.explode("items").alias("other"))
             .groupBy("item", "other").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    buyers = pairs.where("item = other").select("item", F.col("n").cast("double").alias("n_item"))
    similar = (pairs.where("item != other").join(buyers, "item").join(buyers.toDF("other", "n_other"), "other")
               .join(items.where("active").withColumnRenamed("item", "other"), "other")
               .select("item", "other", (F.col("n") / F.sqrt(F.col("n_item") * F.col("n_other"))).alias("similarity")))
    similar = similar.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("other", "similarity"))).alias("similar"))
    # Every buyer of an item gets a candidate for each item bought with it. No pair has more buyers than the item itself.
    candidates = (pairs.groupBy("item").agg((F.max("n") * F.count(F.lit(1))).alias("n"))
                  .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    people = bought.repartition(candidates // TASK_CANDIDATES + 1, "customer_id")
    scored = (join_small(people.select("customer_id", "items", F.explode("items").alias("item")), similar, "item", "inner")
              .select("customer_id", "items", F.inline("similar")).where(~F.array_contains("items", F.col("other")))
              .groupBy("customer_id", "other").agg(F.round(F.sum("similarity"), 6).alias("score")).where("score > 0"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other")
    return (scored.withColumn("item_rank", F.row_number().over(best)).where(F.col("item_rank") <= k)
            .select("customer_id", "item_rank", F.col("other").alias("item"), "score"))


def rfm_scores(purchases: DataFrame, levels: int = 5) -> DataFrame:
    """How recently, how often and for how much every customer bought, each scored from 1 to ``levels`` (best).

    A score is 1 plus the whole part of ``levels`` times the share of customers with a strictly lower value. It
    therefore rises where the value passes the customer at each k/``levels`` of the order, and these few
    values are found exactly by narrowing, so the customers are never sorted.
    """
    measures = {"recency": F.unix_micros("last_purchase_at"), "frequency": F.col("n_purchases"), "monetary": F.col("total_spend")}
    found = (dedupe_purchases(purchases).where("customer_id is not null").groupBy("customer_id")
             .agg(F.max("purchased_at").alias("last_purchase_at"), F.count(F.lit(1)).alias("n_purchases"),
                  F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("bigint").alias("total_spend")).checkpoint())
    n = found.count()
    ranks = {-(-k * n // levels) - 1 for k in range(1, levels)} if n else set()
    steps = order_statistics(found.select(*[v.alias(m) for m, v in measures.items()]), {m: ranks for m in measures}) if n else {}

    def score(measure: str):
        passed = [steps[measure][-(-k * n // levels) - 1] for k in range(1, levels)] if n else []
        return sum([(measures[measure] > F.lit(v)).cast("int") for v in passed], F.lit(1)).alias(f"{measure}_score")
    return found.select("*", *[score(m) for m in measures])


#: Standard errors on either side of a difference that hold it in 95 of 100 cases.
NORMAL_95 = 1.959964


def subscription_effect(purchases: DataFrame) -> DataFrame:
    """Subscribers against similar customers without a subscription, on spend, rating and days between purchases.

    Customers are alike if gender, state, age band and tier of their last purchase agree. Within each such group
    the customers' own means are compared, and groups weigh as much as they have subscribers.
    Groups with one kind of customer only are left out and their subscribers counted.
    ``low`` and ``high`` bound the difference with 95% confidence, from the spread within
    groups, which all groups share. A measure nobody can be compared on has null figures.
    """
    group = ["gender", "state", "age_group", "customer_tier"]
    edges = features.fit_quantile_edges(purchases, "age")
    rows = features.quantile_bins(purchases, "age", labels.AGE_BANDS, "age_group", edges)
    rows = features.loyalty_tier(dedupe_purchases(rows.where("customer_id is not null")))
    span = (F.max(F.unix_micros("purchased_at")) - F.min(F.unix_micros("purchased_at"))) / MICROS_PER_DAY
    measures = {"amount_usd": F.avg("amount_usd"), "rating": F.avg(clean_double(F.col("rating"))),
                "gap_days": F.try_divide(span, F.count(F.lit(1)) - 1)}
    people = (rows.groupBy("customer_id").agg(
        F.max_by(F.struct("subscribed", *group), F.struct("purchased_at", "purchase_id")).alias("last"),
        F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]).alias("all"))
        .where(F.col("last.subscribed").isin(labels.YES, labels.NO)).select("last.*", F.inline("all")).where("value is not null"))

    def side(flag: str, name: str) -> list:
        value = F.when(F.col("subscribed") == flag, F.col("value"))
        return [F.count(value).alias(f"n_{name}"), F.avg(value).alias(f"mean_{name}"),
                (F.coalesce(F.var_pop(value), F.lit(0.0)) * F.count(value)).alias(f"squares_{name}")]

    groups = people.groupBy("measure", *group).agg(*side(labels.YES, "sub"), *side(labels.NO, "other"))
    both = (F.col("n_sub") > 0) & (F.col("n_other") > 0)
    total = lambda x: F.sum(F.when(both, x))
    n_sub, n_other = total(F.col("n_sub")), total(F.col("n_other"))
    variance = lambda side: F.coalesce(F.try_divide(total(F.col(f"squares_{side}")), total(F.col(f"n_{side}") - 1)), F.lit(0.0))
    error = F.sqrt(F.try_divide(variance("sub"), n_sub)
                   + variance("other") * F.try_divide(total(F.col("n_sub") ** 2 / F.nullif("n_other", F.lit(0))), n_sub * n_sub))
    found = groups.groupBy("measure").agg(
        n_sub.alias("n_subscribers"), n_other.alias("n_others"),
        F.sum(F.when(~both, F.col("n_sub"))).alias("n_unmatched"),
        F.try_divide(total(F.col("n_sub") * F.col("mean_sub")), n_sub).alias("subscriber_mean"),
        F.try_divide(total(F.col("n_sub") * F.col("mean_other")), n_sub).alias("other_mean"), error.alias("error"))
    names = purchases.sparkSession.createDataFrame([(name,) for name in measures], "measure string")
    difference = F.col("subscriber_mean") - F.col("other_mean")
    return (names.join(found, "measure", "left").fillna(0, ["n_subscribers", "n_others", "n_unmatched"])
            .select("measure", "n_subscribers", "n_others", "n_unmatched", "subscriber_mean", "other_mean",
                    difference.alias("difference"), (difference - NORMAL_95 * F.col("error")).alias("low"),
                    (difference + NORMAL_95 * F.col("error")).alias("high")))
