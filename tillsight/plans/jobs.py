"""Entry points: each job takes a session and the folder holding the raw tables.

A job reads only what it needs (with declared schemas), builds its plan from
the operators and returns the result as a DataFrame. Jobs that write (the
cleaned table, exports, catalog tables) put their output in the shared
working folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.operators import (approx, audit, cleaning, customers, dashboard, forecast, history, models, profiling,
                                 quality, reports, sequences, trends, views)
from tillsight.plans.prepare import log, log_shape, prepare_transactions, prepare_uploads
from tillsight.session import work_path
from tillsight.sources import tables, uploads
from tillsight.sources.catalog import publish_table
from tillsight.sources.csv import read_csv, write_csv


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared analysis table over the purchases in ``folder``."""
    return prepare_transactions(tables.purchases(spark, folder))


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, purchase count and mean spend per gender."""
    return reports.revenue_by_gender(transactions(spark, folder))


def discounted_high_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted purchases at or above the mean amount."""
    return reports.discounted_high_spenders(transactions(spark, folder))


def top_rated_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five best-rated items."""
    return reports.top_rated_items(transactions(spark, folder), k)


def spend_by_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Mean spend and count for standard and express shipping."""
    return reports.spend_by_shipping(transactions(spark, folder))


def subscription_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers against non-subscribers."""
    return reports.subscription_comparison(transactions(spark, folder))


def top_discounted_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five items most often bought with a discount."""
    return reports.top_discounted_items(transactions(spark, folder), k)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per tier by the report's rule."""
    return reports.tier_distribution(transactions(spark, folder))


def top_items_per_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three best sellers per category."""
    return reports.top_items_per_category(transactions(spark, folder), k)


def repeat_buyer_subscription(spark: SparkSession, folder: str, more_than: int = 5) -> DataFrame:
    """Repeat buyers per subscription flag."""
    return reports.repeat_buyer_subscription(transactions(spark, folder), more_than)


def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per age quartile band."""
    return reports.revenue_by_age_group(transactions(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Overview cards."""
    return dashboard.kpi_summary(transactions(spark, folder))


def gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share per gender."""
    return dashboard.gender_share(transactions(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category."""
    return dashboard.category_revenue(transactions(spark, folder))


def tier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share per stored tier."""
    return dashboard.tier_share(transactions(spark, folder))


def subscription_share(spark: SparkSession, folder: str, at_least: int | None = None) -> DataFrame:
    """Share and mean spend per subscription flag."""
    return dashboard.subscription_share(transactions(spark, folder), at_least)


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and age range per band."""
    return dashboard.age_distribution(transactions(spark, folder))


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Age against amount points with multiplicity."""
    return dashboard.scatter_points(transactions(spark, folder))


def best_sellers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten best-selling items."""
    return dashboard.best_sellers(transactions(spark, folder), k)


def category_season_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and season."""
    return dashboard.category_season_matrix(transactions(spark, folder))


def rating_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All items ranked by mean rating."""
    return dashboard.rating_ranking(transactions(spark, folder))


def apply_slicers(spark: SparkSession, folder: str, genders=None, categories=None, seasons=None,
                  tiers=None) -> DataFrame:
    """The prepared rows under the four slicers."""
    return dashboard.apply_slicers(transactions(spark, folder), genders, categories, seasons, tiers)


def dataset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, states, categories and items."""
    return dashboard.dataset_coverage(transactions(spark, folder))


def shipping_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Mean spend for every shipping method."""
    return dashboard.shipping_ranking(transactions(spark, folder))


def slicer_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and count for every slicer combination and rollup."""
    return dashboard.slicer_cube(transactions(spark, folder))


def saved_view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Overview figures for every saved view."""
    return dashboard.saved_view_kpis(transactions(spark, folder), tables.saved_views(spark, folder))


# ---- profiling of the raw purchases ------------------------------------------------------

def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the raw purchase table."""
    return profiling.table_shape(tables.purchases(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first purchases by purchase id."""
    return profiling.preview(tables.purchases(spark, folder), n)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Schema with present-value counts."""
    return profiling.column_info(tables.purchases(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric columns, exact quartiles."""
    return profiling.describe_numeric(tables.purchases(spark, folder))


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with approximate quartiles, in one scan."""
    return profiling.describe_numeric(tables.purchases(spark, folder), exact=False)


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the text columns."""
    return profiling.describe_categorical(tables.purchases(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values."""
    return profiling.null_counts(tables.purchases(spark, folder))


def discount_promo_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the promo flag always equals the discount flag."""
    return cleaning.columns_equal(tables.purchases(spark, folder), "promo_code_used",
                                  "discount_applied")


def value_counts(spark: SparkSession, folder: str, column: str = "age_group",
                 declared: list[str] | None = None) -> DataFrame:
    """Frequency of each value of a prepared column; the age bands are declared by default."""
    if declared is None and column == "age_group":
        declared = labels.AGE_BANDS
    return profiling.value_counts(transactions(spark, folder), column, declared)


def tier_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of each stored tier."""
    return profiling.label_shares(transactions(spark, folder), "customer_tier", labels.TIERS)


def profile_raw_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Type, present, missing and distinct counts per raw column."""
    return profiling.profile_columns(tables.purchases(spark, folder))


def category_rating_medians(spark: SparkSession, folder: str) -> DataFrame:
    """The medians that fill missing ratings."""
    return profiling.category_rating_medians(tables.purchases(spark, folder))


def imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ratings before and after filling."""
    raw = tables.purchases(spark, folder)
    return profiling.imputation_counts(raw, prepare_transactions(raw))


def age_quartile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The quartile edges behind the age bands."""
    return profiling.quartile_edges(tables.purchases(spark, folder))


def unmapped_frequency_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency labels the days mapping does not cover."""
    return profiling.unmapped_labels(tables.purchases(spark, folder))


def tier_rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose tier differs between the two rules."""
    return profiling.tier_rule_conflicts(tables.purchases(spark, folder))


def drop_redundant_promo(spark: SparkSession, folder: str, guard: bool = False) -> DataFrame:
    """The raw purchases without the promo flag."""
    raw = tables.purchases(spark, folder)
    return cleaning.drop_redundant(raw, "promo_code_used", "discount_applied" if guard else None)


# ---- data quality ------------------------------------------------------------------------

def purchase_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write failing rows to a quarantine table and passing rows on; return (purchase, rule) pairs.

    Every row is written into ``status=passed`` or ``status=quarantine``, quarantined rows
    carrying their broken rules. Each folder has a pass of its own over the purchases, as dealing
    rows out to both at once would sort them all first.
    """
    raw = tables.purchases(spark, folder)
    catalog = tables.item_catalog(spark, folder)
    target = out or work_path(spark, "purchase_validation")
    checked = quality.rule_checks(raw, catalog)
    for status, rows in (("passed", checked.where(F.size("_broken") == 0)),
                         ("quarantine", checked.where(F.size("_broken") > 0))):
        rows.write.mode("overwrite").parquet(f"{target}/status={status}")
    stored = spark.read.parquet(target)
    return (stored.where(F.col("status") == "quarantine")
            .select("purchase_id", F.explode("_broken").alias("reason")))


def validation_outputs(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The passed rows and the quarantined (row, rule) pairs written by ``purchase_validation``."""
    stored = spark.read.parquet(target)
    passed = stored.where(F.col("status") == "passed").drop("status", "_broken")
    failed = (stored.where(F.col("status") == "quarantine")
              .select("*", F.explode("_broken").alias("reason")).drop("status", "_broken"))
    return passed, failed


def catalog_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Item and category pairs that disagree with the item master."""
    return quality.catalog_conformance(tables.purchases(spark, folder),
                                       tables.item_catalog(spark, folder))


# ---- purchase history and the change feed ------------------------------------------------

DEFAULT_AS_OF = "2026-01-01 00:00:00+00:00"


def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase id."""
    return history.dedupe_purchases(tables.purchases(spark, folder))


def apply_purchase_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table: deduplicated purchases with the change feed merged in."""
    return history.apply_amendments(tables.purchases(spark, folder),
                                    tables.purchase_amendments(spark, folder))


def purchases_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The serving table as it stood at ``as_of``, an instant with its offset from UTC."""
    return history.as_of(tables.purchases(spark, folder),
                         tables.purchase_amendments(spark, folder), as_of)


def prepare_serving_transactions(spark: SparkSession, folder: str, table: str = "transactions",
                                 out: str | None = None) -> DataFrame:
    """Rebuild the cleaned table from the amended serving table and publish it in place of ``table``.

    The serving table is checkpointed first, so fitting the medians and age
    edges reads it rather than repeating the merge of the change feed.
    """
    serving = apply_purchase_amendments(spark, folder).checkpoint()
    prepared = prepare_transactions(serving, time_column="updated_at")
    return publish_table(prepared, table, location=out)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer."""
    return history.customer_summary(tables.purchases(spark, folder))


def frequency_declared_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against observed purchase frequency per customer."""
    return history.frequency_declared_vs_observed(tables.purchases(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and late arrivals per purchase day."""
    return history.late_arrival_report(tables.purchases(spark, folder))


# ---- uploaded files ----------------------------------------------------------------------

def ingest_csv_uploads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse uploads, quarantine rejected lines and append parsed rows to the landing table.

    Lines are parsed once: every parsed line is written with its reject
    reason (null when it parses), and the accepted and rejected sets are read
    from that. Lines already landed by an earlier run (same upload and line
    number) are not appended again, so a rerun is harmless. Returns the
    accepted rows of this run.
    """
    parsed = uploads.parse_lines(tables.upload_lines(spark, folder))
    target = out or work_path(spark, "ingest_csv_uploads")
    parsed.write.mode("overwrite").parquet(f"{target}/batch")
    stored = spark.read.parquet(f"{target}/batch")
    batch = stored.where(F.col("reason").isNull()).drop("reason")
    landed = f"{target}/landed"
    try:
        seen = spark.read.parquet(landed).select("upload_id", "line_no")
        fresh = batch.join(seen, ["upload_id", "line_no"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = batch  # nothing has landed yet
    fresh.write.mode("append").parquet(landed)
    return batch


def upload_rejects_of_run(spark: SparkSession, target: str) -> DataFrame:
    """The lines set aside by an ``ingest_csv_uploads`` run that wrote to ``target``."""
    return (spark.read.parquet(f"{target}/batch").where(F.col("reason").isNotNull())
            .select("upload_id", "line_no", "reason"))


def upload_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded lines the ingest sets aside, with the reason."""
    return uploads.ingest_uploads(tables.upload_lines(spark, folder))[1]


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that resend an earlier file."""
    return uploads.duplicate_uploads(tables.upload_lines(spark, folder))


# ---- sinks -------------------------------------------------------------------------------

def prepare_transactions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read purchases, report shape before and after cleaning, write and return the cleaned table."""
    raw = tables.purchases(spark, folder)
    log_shape("raw purchases", raw)
    prepared = prepare_transactions(raw)
    target = out or work_path(spark, "transactions")
    prepared.write.mode("overwrite").parquet(target)
    result = spark.read.parquet(target)
    log_shape("prepared transactions", result)
    return result


def export_transactions_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the cleaned table as CSV with a byte order mark and read it back."""
    tx = transactions(spark, folder)
    target = out or work_path(spark, "export_transactions_csv")
    write_csv(tx, target)
    return read_csv(spark, target, tx.schema, null_tokens=("",), trim_tokens=False, multi_line=True)


def publish_transactions_table(spark: SparkSession, folder: str,
                               name: str = "transactions") -> DataFrame:
    """Publish the cleaned table under ``name`` in the catalog and read it back by name."""
    return publish_table(transactions(spark, folder), name)


# ---- approximate summaries ---------------------------------------------------------------

def approx_age_quartile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartile edges (rank error 1%)."""
    return approx.approx_quantile_edges(tables.purchases(spark, folder), "age")


def approx_category_rating_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-category rating medians (rank error 1%)."""
    return approx.approx_group_medians(tables.purchases(spark, folder))


def approx_distinct_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per state."""
    return approx.approx_distinct_per_group(tables.purchases(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers with at least 1% of all distinct purchases."""
    return approx.heavy_customers(tables.purchases(spark, folder), share)


# ---- customer models ---------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Behaviour segments of customers by k-means."""
    return models.customer_segments(tables.purchases(spark, folder), k)


def subscription_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription probability per customer from a logistic regression."""
    return models.subscription_propensity(tables.purchases(spark, folder))


# ---- trends over time --------------------------------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of customers."""
    return trends.cohort_retention(tables.purchases(spark, folder))


def category_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category against the same month a year before."""
    return trends.category_month_trend(tables.purchases(spark, folder))


def arrival_delay_by_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay percentiles per shipping method."""
    return trends.arrival_delay_by_shipping(tables.purchases(spark, folder))


def repeat_interval_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Days between a customer's consecutive purchases per customer tier."""
    return trends.repeat_interval_by_tier(tables.purchases(spark, folder))


def discount_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean spend with and without a discount per category and season."""
    return reports.discount_uplift(transactions(spark, folder))


def state_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by revenue, with purchases, distinct customers and mean spend."""
    return dashboard.state_revenue_rank(transactions(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method shares of purchases and revenue within each category."""
    return dashboard.payment_method_mix(transactions(spark, folder))


def season_mix_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Season shares of purchases and revenue within each age band."""
    return dashboard.season_mix_by_age_band(transactions(spark, folder))


# ---- customers and corrections -----------------------------------------------------------

def overdue_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Overdue customers per tier and category; each of them goes to a table with the days overdue."""
    delays = customers.customers_by_delay(tables.purchases(spark, folder))
    target = out or work_path(spark, "overdue_customers")
    delays.write.mode("overwrite").partitionBy("customer_tier").parquet(f"{target}/delays")
    stored = spark.read.parquet(f"{target}/delays")
    stored.where("days_overdue > 0").write.mode("overwrite").parquet(f"{target}/overdue")
    return customers.overdue_counts(stored)


def item_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Items that the same customers buy, with shared buyers and lift per pair."""
    return customers.item_affinity(tables.purchases(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How corrections changed purchases and revenue per month and category."""
    return history.revenue_restatement(tables.purchases(spark, folder), tables.purchase_amendments(spark, folder))


def saved_view_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Age against amount for every saved view."""
    return views.view_scatter(transactions(spark, folder), tables.saved_views(spark, folder))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three active items per customer that buyers of the same items also bought."""
    return customers.recommend_items(tables.purchases(spark, folder), tables.item_catalog(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return customers.rfm_scores(tables.purchases(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Expected weekly purchases per item and state; the errors of the test go to a table of their own."""
    target = out or work_path(spark, "demand_forecast")
    forecast.demand_forecast(tables.purchases(spark, folder)).write.mode("overwrite").parquet(f"{target}/weeks")
    stored = spark.read.parquet(f"{target}/weeks")
    forecast.forecast_errors(stored).write.mode("overwrite").parquet(f"{target}/errors")
    log.info("demand forecast: %s", spark.read.parquet(f"{target}/errors").first())
    return stored.drop("repeated_purchases")


def amendment_audit_trail(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What every change did to its purchase, field by field, kept as a table.

    The trail follows from all changes, so it is written anew: a change sent again adds nothing, and
    one that arrives late takes its place in the order.
    """
    target = out or work_path(spark, "amendment_audit_trail")
    trail = audit.change_trail(tables.purchases(spark, folder), tables.purchase_amendments(spark, folder))
    trail.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def prepare_uploads_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare every uploaded file with its own medians and age edges, store the rows and list files left out."""
    target = out or work_path(spark, "prepare_uploads")
    lines = tables.upload_lines(spark, folder)
    resent = uploads.duplicate_uploads(lines).select("upload_id")
    rows = uploads.ingest_uploads(lines)[0].join(resent, "upload_id", "left_anti").checkpoint()
    prepared, left_out = prepare_uploads(rows)
    prepared.write.mode("overwrite").parquet(f"{target}/rows")
    left_out.write.mode("overwrite").parquet(f"{target}/left_out")
    return spark.read.parquet(f"{target}/rows")


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers of each tier take to buy again, counting those who have not returned."""
    return trends.repurchase_survival(tables.purchases(spark, folder))


def subscription_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers against similar customers without a subscription."""
    return customers.subscription_effect(tables.purchases(spark, folder))


def purchase_sequences(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """The orders of items that at least one in a hundred customers follow."""
    return sequences.purchase_sequences(tables.purchases(spark, folder), min_share)
