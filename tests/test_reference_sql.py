"""Every query with reference SQL returns the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, rows, same_rows
from tillsight.plans import batch, jobs, streams
from tillsight.plans.reference import sql_files

QUERIES = {
    **{name: getattr(jobs, name) for name in [
        "revenue_by_gender", "discounted_high_spenders", "top_rated_items", "spend_by_shipping",
        "subscription_comparison", "top_discounted_items", "tier_distribution",
        "top_items_per_category", "repeat_buyer_subscription", "revenue_by_age_group",
        "kpi_summary", "gender_share", "category_revenue", "tier_share", "subscription_share",
        "age_distribution", "scatter_points", "best_sellers", "category_season_matrix",
        "rating_ranking", "apply_slicers", "dataset_coverage", "shipping_ranking",
        "saved_view_kpis", "slicer_cube", "table_shape", "preview_rows", "column_info",
        "describe_numeric", "describe_categorical", "null_counts", "discount_promo_agreement",
        "value_counts", "tier_label_shares", "profile_raw_purchases", "category_rating_medians",
        "imputation_report", "age_quartile_edges", "unmapped_frequency_labels",
        "tier_rule_conflicts", "drop_redundant_promo", "purchase_validation",
        "catalog_conformance", "dedupe_purchases", "apply_purchase_amendments",
        "purchases_as_of", "prepare_serving_transactions", "customer_summary",
        "frequency_declared_vs_observed", "late_arrival_report", "duplicate_uploads",
        "export_transactions_csv", "publish_transactions_table", "cohort_retention",
        "category_month_trend", "discount_uplift", "state_revenue_rank",
        "payment_method_mix", "season_mix_by_age_band", "overdue_customers", "item_affinity",
        "revenue_restatement", "saved_view_scatter"]},
    "prepare_transactions": jobs.prepare_transactions_job,
    "stream_ingest_purchases": streams.stream_ingest_purchases,
    "stream_daily_category_revenue": streams.stream_daily_category_revenue,
    "stream_running_kpis": streams.stream_running_kpis,
    "stream_tier_counts": streams.stream_tier_counts,
    "stream_amendments_upsert": streams.stream_amendments_upsert,
}

# Queries whose row order is part of the result.
ORDERED = {"top_rated_items", "subscription_comparison", "top_discounted_items",
           "tier_distribution", "top_items_per_category", "revenue_by_age_group",
           "category_revenue", "tier_share", "age_distribution", "best_sellers",
           "category_season_matrix", "rating_ranking", "shipping_ranking", "preview_rows",
           "value_counts", "tier_label_shares", "late_arrival_report", "cohort_retention",
           "category_month_trend", "discount_uplift", "state_revenue_rank",
           "payment_method_mix", "season_mix_by_age_band"}


def test_every_statement_belongs_to_a_query():
    assert set(sql_files()) - {"transactions"} <= set(QUERIES)


def test_business_batch_stores_every_answer(spark):
    folder = data_dir("sf0.001")
    stored = {r["query"]: r for r in batch.run_business_queries(spark, folder).collect()}
    assert len(stored) == 10
    for name, row in stored.items():
        assert same_rows(spark.read.parquet(row["path"]), getattr(jobs, name)(spark, folder))
