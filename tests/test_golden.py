"""Hand-checked results on the twelve-row table, row order included."""

from __future__ import annotations

import pytest

from tests import golden
from tests.conftest import rows
from tillsight.operators import dashboard, reports
from tillsight.operators.features import fit_quantile_edges
from tillsight.plans.prepare import prepare_transactions


@pytest.fixture(scope="module")
def tx(spark):
    return prepare_transactions(golden.purchases(spark)).cache()


def test_ratings_filled_with_category_medians(tx):
    got = {r["customer_id"]: r["rating"] for r in tx.collect()}
    assert [got[i] for i in (3, 5, 7)] == [3.75, 3.75, 3.75]
    assert got[11] is None and got[12] is None
    assert sum(v is None for v in got.values()) == 2


def test_age_edges_and_band_sizes(spark, tx):
    assert fit_quantile_edges(golden.purchases(spark), "age") == [18.0, 30.0, 42.5, 56.25, 70.0]
    sizes = {r["age_group"]: r["count"] for r in tx.groupBy("age_group").count().collect()}
    assert sizes == {"青年": 4, "成年": 2, "中年": 3, "老年": 3}


def test_revenue_by_gender(tx):
    assert sorted(rows(reports.revenue_by_gender(tx))) == [("女", 305, 4, 76.25),
                                                           ("男", 415, 8, 51.875)]


def test_discounted_high_spenders(tx):
    assert sorted(r[0] for r in rows(reports.discounted_high_spenders(tx))) == [3, 4, 9]


def test_top_rated_items(tx):
    assert rows(reports.top_rated_items(tx)) == [
        ("dress", 5.0, 1), ("sandals", 4.0, 1), ("socks", 3.75, 1), ("jeans", 3.62, 2),
        ("shirt", 3.58, 3)]


def test_spend_by_shipping(tx):
    assert sorted(rows(reports.spend_by_shipping(tx))) == [("快递", 63.75, 4), ("标准快递", 47.0, 5)]


def test_subscription_comparison(tx):
    assert rows(reports.subscription_comparison(tx)) == [("否", 8, 67.5, 540, 3.79),
                                                         ("是", 4, 45.0, 180, 3.75)]


def test_top_discounted_items(tx):
    assert rows(reports.top_discounted_items(tx)) == [
        ("socks", 100.0), ("shirt", 66.67), ("boots", 50.0), ("jeans", 50.0), ("dress", 0.0)]


def test_tier_distribution(tx):
    assert rows(reports.tier_distribution(tx)) == [("忠实客户", 7, 58.3), ("回头客", 4, 33.3),
                                                   ("新客户", 1, 8.3)]


def test_top_items_per_category(tx):
    assert rows(reports.top_items_per_category(tx)) == [
        (1, "accessories", "hat", 2), (1, "clothing", "shirt", 3), (2, "clothing", "jeans", 2),
        (3, "clothing", "dress", 1), (1, "footwear", "boots", 2), (2, "footwear", "sandals", 1)]


def test_repeat_buyer_subscription(tx):
    assert sorted(rows(reports.repeat_buyer_subscription(tx))) == [("否", 7, 21.0), ("是", 2, 30.0)]


def test_revenue_by_age_group(tx):
    assert rows(reports.revenue_by_age_group(tx)) == [
        ("青年", 200, 4, 50.0), ("中年", 190, 3, 63.3333), ("老年", 180, 3, 60.0),
        ("成年", 150, 2, 75.0)]


def test_kpi_summary(tx):
    assert rows(dashboard.kpi_summary(tx)) == [(12, 720, 60.0, 3.78, 91.7)]


def test_shipping_ranking_puts_two_day_first(tx):
    first = rows(dashboard.shipping_ranking(tx))[0]
    assert first[:2] == ("两日达", 76.6667)


def test_totals_agree_across_reports(tx):
    total = rows(dashboard.kpi_summary(tx))[0][1]
    for report in (reports.revenue_by_gender, reports.subscription_comparison,
                   reports.revenue_by_age_group, dashboard.category_revenue):
        df = report(tx)
        assert sum(r["total_revenue"] for r in df.collect()) == total
