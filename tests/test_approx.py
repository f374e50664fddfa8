"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from tillsight.functions.measures import clean_double
from tillsight.operators import approx, history, profiling
from tillsight.sources import tables
from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def purchases(request, spark):
    return tables.purchases(spark, data_dir(request.param))


def _rank_ok(values, q, edge, err=0.01):
    n = len(values)
    below = sum(v < edge for v in values)
    at_or_below = sum(v <= edge for v in values)
    return edge in set(values) and below <= (q + err) * n and at_or_below >= (q - err) * n


def test_age_edges_within_rank_error(purchases):
    ages = [r[0] for r in purchases.where(F.col("age").isNotNull()).select("age").collect()]
    got = {r["q"]: r["edge"] for r in approx.approx_quantile_edges(purchases).collect()}
    assert got[0.0] == min(ages) and got[1.0] == max(ages)
    for q in (0.25, 0.5, 0.75):
        assert _rank_ok(ages, q, got[q])


def test_category_medians_within_rank_error(purchases):
    got = approx.approx_group_medians(purchases).collect()
    data = {}
    for r in purchases.select("category", clean_double(F.col("rating")).alias("r")).collect():
        if r["category"] is not None and r["r"] is not None:
            data.setdefault(r["category"], []).append(r["r"])
    assert {r["category"] for r in got} == set(profiling.category_rating_medians(purchases)
                                               .toPandas()["category"])
    for r in got:
        values = data.get(r["category"], [])
        assert r["n_rated"] == len(values)
        if values:
            assert _rank_ok(values, 0.5, r["median_rating"])


def test_distinct_customers_within_five_percent(purchases):
    exact = {r[0]: r[1] for r in purchases.where(F.col("state").isNotNull())
             .groupBy("state").agg(F.count_distinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_per_group(purchases).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_heavy_customers(purchases):
    d = history.dedupe_purchases(purchases)
    total = d.count()
    exact = {r[0]: r[1] for r in d.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_customers(purchases).collect()}
    for c, n in exact.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    for c, n in got.items():
        assert abs(n - exact[c]) <= 0.001 * total


def test_approx_describe_quartiles_within_rank_error(purchases):
    exact = {r["column_name"]: r for r in profiling.describe_numeric(purchases).collect()}
    for r in profiling.describe_numeric(purchases, exact=False).collect():
        e = exact[r["column_name"]]
        assert (r["n"], r["min"], r["max"]) == (e["n"], e["min"], e["max"])
        assert math.isclose(r["mean"], e["mean"], rel_tol=1e-9)
        col = r["column_name"]
        values = [x[0] for x in purchases.select(clean_double(F.col(col).cast("double")))
                  .where(F.col(col).isNotNull()).collect() if x[0] is not None]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, q, r[name])


def test_arrival_delay_percentiles_within_rank_error(purchases):
    from tillsight.operators import trends
    hours = (F.unix_micros("received_at") - F.unix_micros("purchased_at")) / 3_600_000_000.0
    data = {}
    for r in purchases.select("shipping_type", hours.alias("h")).collect():
        data.setdefault(r["shipping_type"], []).append(r["h"])
    for r in trends.arrival_delay_by_shipping(purchases).collect():
        values = data[r["shipping_type"]]
        assert r["n_rows"] == len(values) and r["max_hours"] == max(values)
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            assert _rank_ok(values, q, r[name], err=0.001)
