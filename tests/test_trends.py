"""Gaps between consecutive purchases: exact against a brute-force ordering, whatever the slicing."""

from __future__ import annotations

import datetime
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsight.functions import labels
from tillsight.operators import trends
from tillsight.sources import tables

DAY = 86_400_000_000


def _brute_previous(rows):
    """(key, ts, tiebreak) rows -> {tiebreak: previous ts or None}, by sorting everything."""
    out, last = {}, {}
    for key, ts, tb in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out[tb] = last.get(key)
        last[key] = ts
    return out


@pytest.mark.parametrize("hot_rows", [1, 3, 1000])
def test_previous_in_key_is_exact_for_any_slicing(spark, hot_rows):
    base = datetime.datetime(2025, 1, 1)
    # Made-up rows: one hot key with ties in time, a key with one row, a key whose rows share one instant.
    data = [(7, base + datetime.timedelta(hours=h % 37), i) for i, h in enumerate(range(0, 400, 3))]
    data += [(7, base + datetime.timedelta(hours=5), 1000), (7, base + datetime.timedelta(hours=5), 999)]
    data += [(1, base, 2000), (2, base, 3001), (2, base, 3000), (2, base, 3002)]
    df = spark.createDataFrame(data, "k bigint, at timestamp, id bigint")
    got = {r["id"]: r["prev"] for r in
           trends.previous_in_key(df, "k", "at", "id", "prev", hot_rows=hot_rows).collect()}
    assert got == _brute_previous(data)


def test_previous_in_key_without_broadcast_is_exact(spark):
    base = datetime.datetime(2025, 3, 1)
    # Made-up rows: two hot keys and one small key; a zero bound forces the shuffle join.
    data = [(k, base + datetime.timedelta(minutes=(i * 7) % 23), i)
            for i, k in enumerate([1, 2] * 20 + [3])]
    df = spark.createDataFrame(data, "k bigint, at timestamp, id bigint")
    got = {r["id"]: r["prev"] for r in trends.previous_in_key(
        df, "k", "at", "id", "prev", hot_rows=4, max_broadcast_rows=0).collect()}
    assert got == _brute_previous(data)


# Made-up rows: a few keys, minute offsets with many ties, any slicing threshold.
ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, hot_rows=st.integers(1, 8))
def test_previous_in_key_property(spark, rows, hot_rows):
    base = datetime.datetime(2025, 6, 1)
    data = [(k, base + datetime.timedelta(minutes=m), i) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, at timestamp, id bigint")
    got = {r["id"]: r["prev"] for r in
           trends.previous_in_key(df, "k", "at", "id", "prev", hot_rows=hot_rows).collect()}
    assert got == _brute_previous(data)


def _tier(previous):
    if previous == 1:
        return labels.TIER_NEW
    if previous is not None and previous <= 10:
        return labels.TIER_RETURNING
    return labels.TIER_LOYAL


def _brute_gaps(purchases):
    cols = purchases.select("purchase_id", "customer_id", "previous_purchases",
                            F.unix_micros("purchased_at").alias("t")).collect()
    distinct = {r["purchase_id"]: r for r in cols}
    ordered = sorted((r for r in distinct.values() if r["customer_id"] is not None),
                     key=lambda r: (r["customer_id"], r["t"], r["purchase_id"]))
    gaps, last = {}, {}
    for r in ordered:
        c = r["customer_id"]
        if c in last:
            gaps.setdefault(_tier(r["previous_purchases"]), []).append(((r["t"] - last[c]) / DAY, c))
        last[c] = r["t"]
    return gaps


def _rank_ok(values, q, edge, err):
    n = len(values)
    below = sum(v < edge for v in values)
    at_or_below = sum(v <= edge for v in values)
    return edge in set(values) and below <= (q + err) * n and at_or_below >= (q - err) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeat_interval_by_tier_matches_brute_force(spark, scale):
    purchases = tables.purchases(spark, data_dir(scale))
    gaps = _brute_gaps(purchases)
    whole = trends.repeat_interval_by_tier(purchases).collect()
    sliced = trends.repeat_interval_by_tier(purchases, hot_rows=50).collect()
    assert [r["customer_tier"] for r in whole] == [t for t in labels.TIERS if t in gaps]
    for r, s in zip(whole, sliced):
        exact = ("customer_tier", "n_customers", "n_intervals", "min_days", "max_days")
        assert [r[c] for c in exact] == [s[c] for c in exact]
        assert math.isclose(r["mean_days"], s["mean_days"], rel_tol=1e-12)
        pairs = gaps[r["customer_tier"]]
        days = [d for d, _ in pairs]
        assert r["n_intervals"] == len(days) and r["n_customers"] == len({c for _, c in pairs})
        assert r["min_days"] == min(days) and r["max_days"] == max(days)
        assert math.isclose(r["mean_days"], sum(days) / len(days), rel_tol=1e-9)
        for q, name in ((0.5, "p50_days"), (0.9, "p90_days")):
            assert _rank_ok(days, q, r[name], err=0.001)
