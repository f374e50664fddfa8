"""Per-view dashboard datasets equal filtering first and computing each dataset directly."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, rows
from tillsight.operators import dashboard, views
from tillsight.plans.prepare import prepare_transactions
from tillsight.sources import tables


@pytest.fixture(scope="module")
def setup(spark):
    folder = data_dir("odd")
    tx = prepare_transactions(tables.purchases(spark, folder)).cache()
    saved = tables.saved_views(spark, folder)
    out = views.view_datasets(tx, saved).unionByName(views.scatter_rows(tx, saved)).cache()
    return tx, saved.collect(), out


def _filtered(tx, v):
    return dashboard.apply_slicers(tx, v["genders"], v["categories"], v["seasons"], v["tiers"])


def _dataset(out, view_id, name, cols):
    return sorted(rows(out.where((out.view_id == view_id) & (out.dataset == name))
                       .select(*cols)), key=str)


def test_every_view_has_its_overview(setup):
    tx, saved, out = setup
    kpis = {r["view_id"]: r for r in out.where(out.dataset == "kpi_summary").collect()}
    assert set(kpis) == {v["view_id"] for v in saved}
    for v in saved[:6]:
        expected = rows(dashboard.kpi_summary(_filtered(tx, v)))[0]
        k = kpis[v["view_id"]]
        assert (k["n_rows"], k["total_revenue"], k["value"], k["share_pct"]) == \
            (expected[0], expected[1], expected[2], expected[4])


@pytest.mark.parametrize("name,direct,cols,expected_cols", [
    ("category_revenue", dashboard.category_revenue, ["key1", "total_revenue", "n_orders"], None),
    ("gender_share", dashboard.gender_share, ["key1", "total_revenue", "share_pct"], None),
    ("tier_share", dashboard.tier_share, ["key1", "n_rows", "share_pct"], None),
    ("subscription_share", dashboard.subscription_share,
     ["key1", "n_rows", "share_pct", "value"], None),
    ("age_distribution", dashboard.age_distribution,
     ["key1", "min_age", "max_age", "n_rows"], None),
    ("best_sellers", dashboard.best_sellers, ["key1", "n_orders", "total_revenue"], None),
    ("rating_ranking", dashboard.rating_ranking, ["item_rank", "key1", "value"], None),
    ("shipping_ranking", dashboard.shipping_ranking, ["key1", "value", "n_orders"], None),
])
def test_view_dataset_matches_direct(setup, name, direct, cols, expected_cols):
    tx, saved, out = setup
    for v in saved[:5]:
        expected = sorted(rows(direct(_filtered(tx, v))), key=str)
        assert _dataset(out, v["view_id"], name, cols) == expected, (name, v["view_id"])


def test_category_season_cells(setup):
    tx, saved, out = setup
    v = saved[0]
    matrix = rows(dashboard.category_season_matrix(_filtered(tx, v)))
    expected = sorted(((r[0], season, value) for r in matrix
                       for season, value in zip(["春季", "夏季", "秋季", "冬季"], r[1:])
                       if value is not None), key=str)
    assert _dataset(out, v["view_id"], "category_season_matrix",
                    ["key1", "key2", "total_revenue"]) == expected


def test_scatter_points_of_every_view(setup):
    tx, saved, out = setup
    for v in saved[:6]:
        expected = [(v["view_id"], *(None if x is None else str(x) for x in r[:2]), r[2])
                    for r in rows(dashboard.scatter_points(_filtered(tx, v)))]
        assert _dataset(out, v["view_id"], "scatter_points", ["view_id", "key1", "key2", "n_rows"]) == \
            sorted(expected, key=str)


def test_figures_of_an_empty_table(spark):
    tx = prepare_transactions(tables.purchases(spark, data_dir("sf0.001")).limit(0))
    assert rows(dashboard.kpi_summary(tx)) == [(0, None, None, None, None)]
