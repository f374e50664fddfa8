"""Customer and revenue trends over time: cohort retention, year-on-year revenue,
arrival delays and the time between a customer's purchases.

Cohorts, yearly trends and delays work on distinct purchases or arrivals reduced
to small grouped tables first (customer-month pairs, category-months, shipping
methods), so the windows and self-joins only ever see those grouped rows. Gaps
between consecutive purchases need the rows in order per customer; a customer
with very many rows is cut into time slices first (see ``previous_in_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import pct
from tillsight.functions.small import MAX_BROADCAST_ROWS, bounded_rows
from tillsight.operators.history import MICROS_PER_DAY, MICROS_PER_HOUR, dedupe_purchases, utc_date

# Rows of one key that one task orders at most before the key is cut into time slices.
HOT_ROWS = 500_000


def utc_month(ts) -> F.Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    A customer's cohort is the UTC month of their first purchase; month 0 is
    that month itself (always 100%).
    """
    months = (dedupe_purchases(purchases).where(F.col("customer_id").isNotNull())
              .select("customer_id", utc_month(F.col("purchased_at")).alias("month"))
              .dropDuplicates())
    per_customer = Window.partitionBy("customer_id")
    active = (months.withColumn("cohort_month", F.min("month").over(per_customer))
              .withColumn("months_since",
                          F.months_between("month", "cohort_month").cast("int")))
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("n_active"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("n_active").alias("n_customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "n_customers", "n_active",
                    pct(F.col("n_active"), F.col("n_customers"), 1).alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def category_month_trend(purchases: DataFrame) -> DataFrame:
    """Revenue per category and UTC month, with the same month one year before."""
    monthly = (dedupe_purchases(purchases)
               .groupBy("category", utc_month(F.col("purchased_at")).alias("month"))
               .agg(F.sum("amount_usd").alias("total_revenue"),
                    F.count(F.lit(1)).alias("n_purchases")))
    prior = monthly.select(F.col("category").alias("_c"),
                           F.add_months("month", 12).alias("_m"),
                           F.col("total_revenue").alias("prior_year_revenue"))
    joined = monthly.join(prior, monthly["category"].eqNullSafe(prior["_c"])
                          & (monthly["month"] == prior["_m"]), "left")
    change = F.when(F.col("prior_year_revenue") > 0,
                    pct(F.col("total_revenue") - F.col("prior_year_revenue"),
                        F.col("prior_year_revenue"), 1))
    return (joined.select("category", "month", "total_revenue", "n_purchases",
                          "prior_year_revenue", change.alias("yoy_change_pct"))
            .orderBy(F.col("category").asc_nulls_first(), "month"))


def arrival_delay_by_shipping(purchases: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Arrival delay (received minus purchased, in hours) per shipping method.

    Count, exact mean and maximum, and the median, 90th and 99th percentiles
    from mergeable quantile sketches (rank error ``rank_error``), so a method
    holding most rows costs one fixed-size sketch per task.
    """
    hours = (F.unix_micros("received_at") - F.unix_micros("purchased_at")) / float(MICROS_PER_HOUR)
    qs = F.percentile_approx(hours, [0.5, 0.9, 0.99], int(round(10 / rank_error)))
    return (purchases.groupBy("shipping_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hours).alias("mean_hours"),
                 qs.alias("_q"), F.max(hours).alias("max_hours"))
            .select("shipping_type", "n_rows", "mean_hours",
                    F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                    F.col("_q")[2].alias("p99_hours"), "max_hours")
            .orderBy(F.col("shipping_type").asc_nulls_first()))


def previous_in_key(df: DataFrame, key: str, ts: str, tiebreak: str, out: str,
                    hot_rows: int = HOT_ROWS, sizes_from: DataFrame | None = None,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS, value: str | None = None) -> DataFrame:
    """Add ``out``: the ``ts`` (or ``value``) of the row before each row of the same ``key``.

    Rows are ordered by ``ts``, then ``tiebreak``; the first row of a key gets
    null. ``key`` must not be null. A window per key alone would sort a key that
    holds a third of all rows in a single task, so a key with more than
    ``hot_rows`` rows is cut into time slices of about ``hot_rows`` rows each.
    The window then runs per (key, slice), and the first row of a slice takes
    the last time of the key's previous non-empty slice from a small table of
    slice ends. The hot keys are found by one aggregate (partial per task) over
    ``sizes_from`` (default ``df``); any table with about the same rows per key,
    such as the input before deduplication, will do, as the slicing only steers
    the work and the result is exact for any slicing. With no hot key the plan
    is a plain window per key; with more than ``max_broadcast_rows`` hot keys
    their slice widths are joined by a shuffle join instead of a broadcast.
    """
    value = value or ts
    micros = F.unix_micros(F.col(ts))
    measured = df if sizes_from is None else sizes_from
    stats = measured.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"),
                                      F.max(micros).alias("_hi"))
    width = F.floor((F.col("_hi") - F.col("_lo")).cast("double") * hot_rows / F.col("_n")) + 1
    hot = stats.where(F.col("_n") > hot_rows).select(key, "_lo", width.cast("bigint").alias("_w"))
    found = bounded_rows(hot, max_broadcast_rows)
    if found == []:
        per_key = Window.partitionBy(key).orderBy(F.col(ts), F.col(tiebreak))
        return df.withColumn(out, F.lag(value).over(per_key))
    hot = hot if found is None else F.broadcast(df.sparkSession.createDataFrame(found, hot.schema))
    slice_of = F.floor((micros - F.col("_lo")) / F.col("_w"))
    sliced = df.join(hot, key, "left").withColumn(
        "_slice", F.coalesce(slice_of, F.lit(0)).cast("bigint"))
    in_slice = Window.partitionBy(key, "_slice").orderBy(F.col(ts), F.col(tiebreak))
    ordered = sliced.withColumn(out, F.lag(value).over(in_slice))
    per_key = Window.partitionBy(key).orderBy("_slice")
    bridges = (sliced.where(F.col("_w").isNotNull()).groupBy(key, "_slice")
               .agg(F.max_by(value, F.struct(ts, tiebreak)).alias("_end"))
               .select(key, "_slice", F.lag("_end").over(per_key).alias("_bridge")))
    return (ordered.join(bridges, [key, "_slice"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_bridge")))
            .select(*df.columns, out))


def repeat_interval_by_tier(purchases: DataFrame, rank_error: float = 0.001,
                            hot_rows: int = HOT_ROWS) -> DataFrame:
    """Days between a customer's consecutive distinct purchases, per customer tier.

    Each gap belongs to the later purchase and its tier (by the feature rule on
    that purchase's count of earlier purchases). Per tier: customers with a gap,
    gaps, exact mean, minimum and maximum, and the median and 90th percentile
    from mergeable quantile sketches (rank error ``rank_error``).
    """
    distinct = (dedupe_purchases(purchases).where(F.col("customer_id").isNotNull())
                .select("purchase_id", "customer_id", "previous_purchases", "purchased_at"))
    known = purchases.where(F.col("customer_id").isNotNull())
    gaps = previous_in_key(distinct, "customer_id", "purchased_at", "purchase_id", "_prev",
                           hot_rows, sizes_from=known).where(F.col("_prev").isNotNull())
    days = (F.unix_micros("purchased_at") - F.unix_micros("_prev")) / float(MICROS_PER_DAY)
    qs = F.percentile_approx(days, [0.5, 0.9], int(round(10 / rank_error)))
    tier = labels.feature_tier(F.col("previous_purchases")).alias("customer_tier")
    figures = (gaps.groupBy(tier)
               .agg(F.count(F.lit(1)).alias("n_intervals"), F.avg(days).alias("mean_days"),
                    F.min(days).alias("min_days"), qs.alias("_q"), F.max(days).alias("max_days")))
    # Customers per tier in two levels, apart from the sketches: a distinct count in the same
    # aggregate would keep one sketch per (tier, customer) pair.
    customers = (gaps.select(tier, "customer_id").distinct().groupBy("customer_tier")
                 .agg(F.count(F.lit(1)).alias("n_customers")))
    order = F.array_position(F.array(*[F.lit(t) for t in labels.TIERS]), F.col("customer_tier"))
    return (figures.join(customers, "customer_tier")
            .select("customer_tier", "n_customers", "n_intervals", "mean_days", "min_days",
                    F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"),
                    "max_days")
            .orderBy(order))


def repurchase_survival(purchases: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """How long customers of each tier take to buy again, counting those who have not returned (Kaplan-Meier).

    Every purchase starts a wait, which belongs to its tier and ends with the customer's next
    purchase; the last one waits up to the latest purchase of all. Per tier and whole number of days with a return:
    waits of that length or longer, returns after exactly that length, and the estimated share that waits longer.
    """
    start = F.struct(labels.feature_tier(F.col("previous_purchases")).alias("tier"), F.unix_micros("purchased_at").alias("at"))
    known = purchases.where("customer_id is not null")
    starts = dedupe_purchases(known).select("customer_id", "purchase_id", "purchased_at", start.alias("start"))
    returns = previous_in_key(starts, "customer_id", "purchased_at", "purchase_id", "before", hot_rows,
                              sizes_from=known, value="start").where("before is not null")
    last = starts.groupBy("customer_id").agg(F.max_by("start", F.struct("purchased_at", "purchase_id")).alias("before"))
    now = F.broadcast(known.agg(F.max(F.unix_micros("purchased_at")).alias("now")))
    days = lambda end: F.floor((end - F.col("before.at")) / MICROS_PER_DAY).cast("int").alias("wait_days")
    tier = F.col("before.tier").alias("customer_tier")
    waits = (returns.select(tier, days(F.unix_micros("purchased_at")), F.lit(1).alias("returned"))
             .unionByName(last.join(now).select(tier, days(F.col("now")), F.lit(0).alias("returned")))
             .groupBy("customer_tier", "wait_days").agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("n_returned")))
    by_tier = Window.partitionBy("customer_tier")
    at_risk = F.sum("n").over(by_tier.orderBy(F.desc("wait_days")))
    waiting = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(by_tier.orderBy("wait_days"))
    return (waits.withColumn("n_at_risk", at_risk).where("n_returned > 0")
            .select("customer_tier", "wait_days", "n_at_risk", "n_returned", waiting.alias("share_waiting")))
