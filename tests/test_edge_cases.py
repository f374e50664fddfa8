"""Edge cases of the cleaning, feature and profiling operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.conftest import rows
from tillsight.functions import labels
from tillsight.operators import cleaning, features, profiling, reports
from tillsight.plans.prepare import prepare_transactions
from tillsight.sources.csv import read_csv, write_csv


def test_csv_reader_tokens_quotes_and_bom(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffa,b,c\nNA,,\"a\"\"b,c\"\n")
    got = read_csv(spark, path, spark.createDataFrame([], "a string, b string, c string").schema)
    assert got.columns == ["a", "b", "c"]
    assert rows(got) == [(None, None, 'a"b,c')]


def test_csv_writer_keeps_spaces_and_marks_every_file(spark, scratch_dir):
    df = spark.createDataFrame([(1, "  padded  "), (2, "x")], "id bigint, s string").repartition(2)
    out = os.path.join(scratch_dir, "out")
    write_csv(df, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 2
    for p in parts:
        with open(os.path.join(out, p), "rb") as f:
            assert f.read(3) == b"\xef\xbb\xbf"
    back = read_csv(spark, out, df.schema, null_tokens=("",), trim_tokens=False)
    assert sorted(rows(back)) == [(1, "  padded  "), (2, "x")]


def test_null_counts_empty_without_missing_values(spark):
    df = spark.createDataFrame([(1, "a")], "x bigint, y string")
    assert profiling.null_counts(df).count() == 0


def test_columns_equal_counts_null_pairs_as_mismatch(spark):
    df = spark.createDataFrame([("是", "是"), (None, None)], "a string, b string")
    assert rows(cleaning.columns_equal(df, "a", "b")) == [(False, 1)]
    assert rows(cleaning.columns_equal(df.limit(0), "a", "b")) == [(True, 0)]


def test_declared_labels_listed_with_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    assert rows(profiling.value_counts(df, "v", ["a", "b", "c"])) == [("a", 2), ("b", 1), ("c", 0)]
    shares = rows(profiling.label_shares(df, "v", ["c", "a"]))
    assert shares == [("c", 0, 0.0), ("a", 2, 50.0)]


def test_null_category_keeps_its_rating(spark):
    rows_in = list(golden.ROWS)
    rows_in[0] = rows_in[0][:4] + (None,) + rows_in[0][5:8] + (4.0,) + rows_in[0][9:]
    rows_in[1] = rows_in[1][:4] + (None,) + rows_in[1][5:8] + (None,) + rows_in[1][9:]
    tx = prepare_transactions(golden.purchases(spark, rows_in))
    got = {r["customer_id"]: r["rating"] for r in tx.collect()}
    assert got[1] == 4.0 and got[2] is None


def test_quartile_edges_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "age bigint")
    assert features.fit_quantile_edges(df, "age") == [1.0, 1.75, 2.5, 4.75, 10.0]
    banded = features.quantile_bins(df, "age", labels.AGE_BANDS, "band")
    assert sorted(rows(banded), key=lambda r: (r[0] is None, r[0] or 0)) == [
        (1, "青年"), (2, "成年"), (3, "中年"), (10, "老年"), (None, None)]


def test_duplicate_edges_fail(spark):
    df = spark.createDataFrame([(20,), (20,), (20,), (20,), (60,)], "age bigint")
    with pytest.raises(ValueError):
        features.fit_quantile_edges(df, "age")


def test_frequency_map_exact_match_only(spark):
    df = spark.createDataFrame([("每周",), ("每周 ",), ("每日",), (None,)], "f string")
    got = rows(features.frequency_in_days(df, "f", "d"))
    assert got == [("每周", 7), ("每周 ", None), ("每日", None), (None, None)]


@pytest.mark.parametrize("rule,expected", [
    ("feature", ["回头客", "回头客", "新客户", "回头客", "回头客", "忠实客户", "忠实客户"]),
    ("report", ["忠实客户", "忠实客户", "新客户", "回头客", "回头客", "忠实客户", "忠实客户"]),
])
def test_tier_rules(spark, rule, expected):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 2, 10, 11, None]], "p bigint")
    got = features.loyalty_tier(df.coalesce(1), "p", "t", rule=rule).select("t").collect()
    assert [r["t"] for r in got] == expected


def test_customer_count_is_not_distinct(spark):
    tx = spark.createDataFrame([("男", 7, 10), ("男", 7, 20), ("男", None, 30)],
                               "gender string, customer_id bigint, amount_usd bigint")
    assert rows(reports.revenue_by_gender(tx)) == [("男", 60, 2, 20.0)]


def test_drop_redundant_guard(spark):
    df = spark.createDataFrame([("是", "否")], "promo_code_used string, discount_applied string")
    assert cleaning.drop_redundant(df, "promo_code_used").columns == ["discount_applied"]
    with pytest.raises(ValueError):
        cleaning.drop_redundant(df, "promo_code_used", "discount_applied")


def test_slicers_ignore_repeats_and_nulls(spark):
    tx = prepare_transactions(golden.purchases(spark))
    from tillsight.operators.dashboard import apply_slicers
    assert apply_slicers(tx).count() == 12
    assert apply_slicers(tx, genders=["女", "女"]).count() == 4
    assert apply_slicers(tx, genders=[], seasons=None).count() == 12
    assert apply_slicers(tx, categories=[None]).count() == 0
    assert apply_slicers(tx, genders=["男"], categories=["footwear"]).count() == 2
    assert tx.where(F.col("gender").isNull()).count() == 0
