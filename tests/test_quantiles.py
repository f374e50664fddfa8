"""Exact quantiles and group medians against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.functions.quantiles import exact_quantiles, group_median

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def brute(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or s[lo] == s[hi]:
        return float(s[lo])
    return (hi - pos) * s[lo] + (pos - lo) * s[hi]


@pytest.mark.parametrize("small", [50_000, 0])
def test_integer_quantiles_both_paths(spark, small):
    rnd = random.Random(3)
    values = [rnd.randint(-10**12, 10**12) for _ in range(3000)] + [5] * 2000
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint").repartition(7)
    got = exact_quantiles(df, ["v"], PROBS, small_distinct=small)["v"]
    assert got == [brute(values, p) for p in PROBS]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=300))
def test_double_quantiles_by_narrowing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, ["v"], PROBS, small_distinct=0, buckets=8)["v"]
    assert got == pytest.approx([brute(values, p) for p in PROBS], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("small", [50_000, 0])
def test_counted_values_weigh_as_many_rows(spark, small):
    rnd = random.Random(7)
    data = [(rnd.choice("ab"), rnd.choice([None, rnd.randint(0, 40)])) for _ in range(900)]
    counted = spark.createDataFrame(data, "g string, v bigint").groupBy("g", "v").count()
    got = exact_quantiles(counted, ["v"], PROBS, small_distinct=small, buckets=8, weight="count")["v"]
    assert got == [brute([v for _, v in data if v is not None], p) for p in PROBS]
    groups = {g: [v for h, v in data if h == g and v is not None] for g in "ab"}
    assert {r["g"]: (r["n"], r["median"]) for r in group_median(counted, "v", "g", weight="count").collect()} == {
        g: (len(v), brute(v, 0.5)) for g, v in groups.items()}


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, ["v"], [0.5])["v"] == [None]


def test_group_median_even_odd_and_skewed(spark):
    rnd = random.Random(5)
    data = [("hot", float(rnd.randint(0, 50)) / 10) for _ in range(5000)]
    data += [("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 4.0), ("b", 2.0), ("c", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in group_median(df, "v", "g").collect()}
    hot = sorted(v for g, v in data if g == "hot")
    assert got["hot"] == (5000, (hot[2499] + hot[2500]) / 2)
    assert got["a"] == (2, 1.5) and got["b"] == (3, 2.0)
    assert "c" not in got
