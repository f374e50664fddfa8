"""Exact rounding rules against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.functions.measures import mean_decimal, pct, ratio_round


def _expected(num, den, places, mode):
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=mode))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1,
                max_size=20))
def test_ratio_round_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select(ratio_round(F.col("n"), F.col("d"), 4).alias("up"),
                    ratio_round(F.col("n"), F.col("d"), 2, "half_even").alias("even")).collect()
    for (n, d), r in zip(pairs, got):
        assert r["up"] == _expected(n, d, 4, ROUND_HALF_UP)
        assert r["even"] == _expected(n, d, 2, ROUND_HALF_EVEN)


def test_halves(spark):
    df = spark.createDataFrame([(29, 8), (-29, 8), (1, 8), (3, 8)], "n bigint, d bigint")
    got = [tuple(r) for r in df.select(ratio_round(F.col("n"), F.col("d"), 2),
                                       ratio_round(F.col("n"), F.col("d"), 2, "half_even")).collect()]
    assert got == [(3.63, 3.62), (-3.63, -3.62), (0.13, 0.12), (0.38, 0.38)]


def test_pct_of_empty_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "a bigint, n bigint")
    assert df.select(pct(F.col("a"), F.col("n"), 1)).first()[0] is None


def test_rating_mean_uses_exact_decimal_sum(spark):
    df = spark.createDataFrame([(4.01,), (4.02,)], "r double")
    # The exact mean 4.015 is a half: half-up gives 4.02 and half-even also 4.02.
    got = df.agg(mean_decimal(F.col("r"), 2), mean_decimal(F.col("r"), 2, "half_even")).first()
    assert tuple(got) == (4.02, 4.02)
