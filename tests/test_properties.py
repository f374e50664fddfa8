"""Properties of the prepared table and the reports on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, same_rows
from tillsight.functions.measures import clean_double
from tillsight.operators import dashboard, reports
from tillsight.plans.prepare import prepare_transactions
from tillsight.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    raw = tables.purchases(spark, data_dir(request.param))
    return raw, prepare_transactions(raw).cache()


def test_one_row_per_raw_row(data):
    raw, tx = data
    assert tx.count() == raw.count()


def test_present_ratings_never_change(data):
    raw, tx = data
    before = raw.select("purchase_id", "received_at", clean_double(F.col("rating")).alias("r0"))
    joined = before.join(tx.select("purchase_id", "received_at", "rating"),
                         ["purchase_id", "received_at"])
    assert joined.where(F.col("r0").isNotNull() & ~(F.col("r0") == F.col("rating"))).count() == 0


def test_equal_ages_share_a_band(data):
    _, tx = data
    per_age = tx.where(F.col("age").isNotNull()).groupBy("age").agg(
        F.count_distinct("age_group").alias("bands"))
    assert per_age.where(F.col("bands") != 1).count() == 0
    assert tx.where(F.col("age").isNull() != F.col("age_group").isNull()).count() == 0


def test_revenue_totals_agree(data):
    _, tx = data
    total = dashboard.kpi_summary(tx).first()["total_revenue"]
    for report in (reports.revenue_by_gender, reports.subscription_comparison,
                   reports.revenue_by_age_group, dashboard.category_revenue):
        assert report(tx).agg(F.sum("total_revenue")).first()[0] == total


@pytest.mark.parametrize("report", [reports.revenue_by_gender, reports.top_rated_items,
                                    reports.top_items_per_category, dashboard.kpi_summary,
                                    dashboard.rating_ranking, dashboard.gender_share])
def test_results_do_not_depend_on_partitioning(data, report):
    _, tx = data
    assert same_rows(report(tx.repartition(3, "item")), report(tx), ordered=True)
