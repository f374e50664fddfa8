"""Purchase history: repeated deliveries, the change feed, customer profiles and arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.measures import clean_double
from tillsight.schema import PURCHASE_ATTRIBUTES, SERVING_COLUMNS

IMAGE = [n for n, _ in PURCHASE_ATTRIBUTES] + ["purchased_at"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase id; repeated deliveries are exact copies.

    The first row per id by arrival is kept. Written as a ranked window, which
    needs no per-column aggregation buffers, unlike a first-value aggregate. Rows are
    dealt out by id first: repeats are few, so ranking them where they are read
    would sort a whole file split in memory and hardly drop a row.
    """
    first = Window.partitionBy("purchase_id").orderBy("received_at")
    return (purchases.repartition("purchase_id").withColumn("_arrival", F.row_number().over(first))
            .where(F.col("_arrival") == 1).drop("_arrival"))


def latest_changes(amendments: DataFrame) -> DataFrame:
    """The winning change per purchase: greatest changed_at, then greatest change_id.

    A max-by aggregate, so each task keeps one candidate per purchase and a
    purchase with many changes never needs a sort of all of them.
    """
    order = F.struct("changed_at", "change_id")
    image = F.struct("change_id", "op", "changed_at", *IMAGE)
    return (amendments.groupBy("purchase_id").agg(F.max_by(image, order).alias("c"))
            .select("purchase_id", "c.*"))


def merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The serving table: ``base`` (one row per purchase) with the winning changes applied.

    The latest change always wins: an upsert replaces or inserts the row with
    updated_at = changed_at; a delete removes the purchase.
    """
    latest = latest_changes(changes)
    kept = base.join(latest.select("purchase_id"), "purchase_id", "left_anti").select(
        "purchase_id", *IMAGE, F.col("received_at").alias("updated_at"))
    upserts = latest.where(F.col("op") == "upsert").select(
        "purchase_id", *IMAGE, F.col("changed_at").alias("updated_at"))
    return kept.unionByName(upserts).select(*SERVING_COLUMNS)


def apply_amendments(purchases: DataFrame, amendments: DataFrame) -> DataFrame:
    """Deduplicate the purchases, then merge the change feed into them."""
    return merge_changes(dedupe_purchases(purchases), amendments)


def revenue_restatement(purchases: DataFrame, amendments: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC month and category, as first received and after all changes.

    Both sides of a purchase are brought together once, by its id; a purchase
    counts as changed in every month and category that it is in on either side.
    """
    month = F.trunc(utc_date(F.col("purchased_at")), "month").alias("month")

    def side(df: DataFrame) -> DataFrame:
        return df.select("purchase_id", F.struct(month, "category", "amount_usd").alias("at"))

    both = side(dedupe_purchases(purchases)).withColumnRenamed("at", "before").join(
        side(apply_amendments(purchases, amendments)).withColumnRenamed("at", "after"), "purchase_id", "full")
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    key = lambda s: F.struct(s["month"].alias("month"), s["category"].alias("category"))
    keys = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(s).isNotNull(), key(F.col(s)))
                                                      for s in ("before", "after")])))
    rows = both.select("before", "after", changed.alias("changed"), F.explode(keys).alias("k"))
    within = lambda s: F.col(s).isNotNull() & key(F.col(s)).eqNullSafe(F.col("k"))
    revenue = lambda s: F.coalesce(F.sum(F.when(within(s), F.col(s)["amount_usd"])), F.lit(0)).cast("bigint")
    return rows.groupBy("k.month", "k.category").agg(
        F.count_if(within("before")).alias("n_before"), F.count_if(within("after")).alias("n_after"),
        revenue("before").alias("revenue_before"), revenue("after").alias("revenue_after"),
        F.count_if("changed").alias("n_changed"))


def as_of(purchases: DataFrame, amendments: DataFrame, instant) -> DataFrame:
    """The serving table as it stood at ``instant``: rows received and changes made by then."""
    t = F.lit(instant).cast("timestamp")
    return apply_amendments(purchases.where(F.col("received_at") <= t),
                            amendments.where(F.col("changed_at") <= t))


def customer_summary(purchases: DataFrame) -> DataFrame:
    """One profile row per customer over distinct purchases."""
    latest = F.struct("purchased_at", "purchase_id")
    return (dedupe_purchases(purchases).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("amount_usd").alias("total_spend"),
                 F.min("purchased_at").alias("first_purchase_at"),
                 F.max("purchased_at").alias("last_purchase_at"),
                 F.avg(clean_double(F.col("rating"))).alias("avg_rating"),
                 F.max_by("previous_purchases", latest).alias("latest_previous_purchases")))


def frequency_declared_vs_observed(purchases: DataFrame) -> DataFrame:
    """Declared purchase frequency (latest purchase) against the observed mean gap in days."""
    latest = F.struct("purchased_at", "purchase_id")
    per_customer = (dedupe_purchases(purchases).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_purchases"),
                         F.min("purchased_at").alias("_first"),
                         F.max("purchased_at").alias("_last"),
                         F.max_by("purchase_frequency", latest).alias("_label")))
    span_days = (F.unix_micros("_last") - F.unix_micros("_first")) / float(MICROS_PER_DAY)
    return (per_customer.where(F.col("n_purchases") >= 2)
            .select("customer_id", "n_purchases",
                    labels.frequency_days(F.col("_label")).alias("declared_days"),
                    (span_days / (F.col("n_purchases") - 1)).alias("observed_gap_days")))


def late_arrival_report(purchases: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC purchase day: rows, rows arriving after the delay, and the longest delay in hours."""
    delay = F.unix_micros("received_at") - F.unix_micros("purchased_at")
    return (purchases.groupBy(utc_date(F.col("purchased_at")).alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > late_after_hours * MICROS_PER_HOUR).alias("n_late"),
                 (F.max(delay) / float(MICROS_PER_HOUR)).alias("max_delay_hours"))
            .orderBy("purchase_date"))
