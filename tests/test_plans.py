"""Physical plans: no Python evaluation, no single-partition windows over rows, pushdown."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tillsight.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
TX_QUERIES = ["revenue_by_gender", "discounted_high_spenders", "top_rated_items",
              "spend_by_shipping", "subscription_comparison", "top_discounted_items",
              "tier_distribution", "top_items_per_category", "repeat_buyer_subscription",
              "revenue_by_age_group", "kpi_summary", "gender_share", "category_revenue",
              "tier_share", "subscription_share", "age_distribution", "scatter_points",
              "best_sellers", "category_season_matrix", "rating_ranking", "dataset_coverage",
              "shipping_ranking", "saved_view_kpis", "slicer_cube", "describe_categorical",
              "profile_raw_purchases", "customer_summary", "apply_purchase_amendments",
              "late_arrival_report", "catalog_conformance", "upload_line_rejects",
              "duplicate_uploads"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    folder = data_dir("sf0.001")
    return {name: plan_text(getattr(jobs, name)(spark, folder)) for name in TX_QUERIES}


@pytest.mark.parametrize("name", TX_QUERIES)
def test_no_python_in_plan(plans, name):
    assert not any(node in plans[name] for node in PYTHON_NODES)


@pytest.mark.parametrize("name", TX_QUERIES)
def test_single_partition_only_over_aggregates(plans, name):
    lines = plans[name].splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = [ln for ln in lines[i + 1:] if re.search(r"HashAggregate|Scan ", ln)]
            assert below and "HashAggregate" in below[0], (name, line)


def test_filters_reach_the_scan(spark):
    plan = plan_text(jobs.spend_by_shipping(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(shipping_type", plan)


def test_unused_columns_are_not_read(spark):
    plan = plan_text(jobs.revenue_by_gender(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        for unused in ("color", "size_label", "payment_method", "state", "season"):
            assert unused not in s


def test_preparation_has_no_shuffle_of_rows(spark):
    tx = jobs.transactions(spark, data_dir("sf0.001"))
    plan = plan_text(tx)
    assert not re.search(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)",
                         plan)
    assert "BroadcastHashJoin" in plan
