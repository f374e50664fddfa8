"""Work that must stay small per task: what is sorted where, how much a file holds, what is computed twice."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.conftest import data_dir, same_rows
from tillsight.functions.small import rows_with_keys
from tillsight.llm.graphs import components
from tillsight.operators import cleaning, customers, features, history, models, profiling, views
from tillsight.plans import jobs, prepare
from tillsight.sources import tables
from tillsight.sources.csv import BOM, read_csv, write_csv


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def purchases(spark):
    return tables.purchases(spark, data_dir("sf0.001"))


def test_repeats_are_dealt_out_by_id_before_anything_is_sorted(purchases, capsys):
    where_read = plan_of(history.dedupe_purchases(purchases), capsys).split("Exchange", 1)[1]
    assert "Sort" not in where_read


VIEWS = "view_id long, genders array<string>, categories array<string>, seasons array<string>, tiers array<string>"


def saved(spark):
    return spark.createDataFrame([
        (4, ["女", "男"], None, [], None), (2, ["男", "女", "男", None], [], None, []), (3, None, None, None, None),
        (9, [], [], [], []), (5, [None], None, None, None), (6, ["女"], None, ["冬季"], None)], VIEWS)


def test_views_with_the_same_values_are_alike(spark):
    firsts = {r["view_id"]: r["first_id"] for r in views.alike_views(saved(spark)).collect()}
    assert firsts == {2: 2, 4: 2, 3: 3, 9: 3, 5: 5, 6: 6}


@pytest.mark.parametrize("whole, part", [("view_scatter", "_scatter"), ("view_datasets", "_datasets")])
def test_alike_views_are_computed_once_and_listed_each(spark, monkeypatch, whole, part):
    tx, built, build = jobs.transactions(spark, data_dir("sf0.001")), [], getattr(views, part)

    def spy(tx, different):
        built.extend(r["view_id"] for r in different.collect())
        return build(tx, different)

    expected = build(tx, saved(spark))
    monkeypatch.setattr(views, part, spy)
    assert same_rows(getattr(views, whole)(tx, saved(spark)), expected)
    assert sorted(built) == [2, 3, 5, 6]


def test_csv_files_are_cut_after_some_rows(spark, scratch_dir):
    df = spark.range(10).selectExpr("id", "concat('line\n', id) as text").coalesce(1)
    write_csv(df, f"{scratch_dir}/csv", file_rows=3)
    files = glob.glob(f"{scratch_dir}/csv/*.csv")
    assert len(files) == 4
    assert all(open(f, encoding="utf-8").read().startswith(f"{BOM}id,text\n") for f in files)
    assert same_rows(read_csv(spark, f"{scratch_dir}/csv", df.schema, multi_line=True), df)


def test_medians_and_age_edges_come_from_one_pass(purchases, monkeypatch):
    odd = purchases.unionAll(purchases.limit(50)).withColumns({
        "rating": F.expr("if(purchase_id % 5 = 0, double('NaN'), rating)"), "age": F.expr("nullif(age, 40)"),
        "category": F.expr("if(purchase_id % 7 = 0, null, category)")}).localCheckpoint()
    seen, fit, median = [], features.fit_quantile_edges, cleaning.group_median
    monkeypatch.setattr(features, "fit_quantile_edges", lambda df, *a, **k: seen.append(df) or fit(df, *a, **k))
    monkeypatch.setattr(cleaning, "group_median", lambda df, *a, **k: seen.append(df) or median(df, *a, **k))
    prepared = prepare.prepare_transactions(odd)
    assert len(seen) == 2 and seen[0] is seen[1] and seen[0].count() < odd.count() / 2
    monkeypatch.setattr(prepare, "local_if_small", lambda counts: None)  # too many values to hold
    assert same_rows(prepared, prepare.prepare_transactions(odd))


def test_candidates_are_ranked_where_they_are_made(spark, purchases, capsys, monkeypatch):
    catalog = tables.item_catalog(spark, data_dir("sf0.001"))
    few = customers.recommend_items(purchases, catalog)
    monkeypatch.setattr(customers, "TASK_CANDIDATES", 5_000)
    many = customers.recommend_items(purchases, catalog)
    assert plan_of(many, capsys).count("Exchange hashpartitioning") == 1
    assert many.rdd.getNumPartitions() > few.rdd.getNumPartitions() == 1
    assert same_rows(many, few)
    assert customers.recommend_items(purchases.where("false"), catalog).isEmpty()


def test_models_read_stored_customers(purchases, capsys):
    assert "parquet" not in plan_of(models.customer_features(purchases), capsys).lower()


def test_validation_writes_each_folder_without_dealing_rows_out(spark, scratch_dir, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    reasons = jobs.purchase_validation(spark, data_dir("sf0.001"), out=scratch_dir)
    passed, failed = jobs.validation_outputs(spark, scratch_dir)
    assert failed.count() == reasons.count() > 0
    assert passed.count() + failed.drop("reason").distinct().count() <= tables.purchases(spark, data_dir("sf0.001")).count()


def test_profile_of_columns_with_many_values(spark, capsys):
    rng = random.Random(3)
    rows = [(i // 2 if i % 5 else None, float("nan") if i % 7 == 0 else rng.random(), str(i % 40), None) for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b double, c string, d string")
    profile = profiling.profile_columns(df, small_distinct=50)
    assert "REPARTITION_BY_NUM" in plan_of(profile, capsys)
    present = [[v for v in column if v is not None and v == v] for column in zip(*rows)]
    assert [tuple(r) for r in profile.collect()] == [
        (name, kind, len(v), 400 - len(v), len(set(v)))
        for name, kind, v in zip("abcd", ("bigint", "double", "string", "string"), present)]


def test_rows_of_many_keys_are_found_by_their_bits(spark, capsys):
    big = spark.range(-500, 3000).selectExpr("nullif(id, 7) as k", "id as v").unionByName(spark.range(9).selectExpr("id as k", "-id as v"))
    keys = spark.range(-50, 900, 3).toDF("k")
    expected = big.join(keys, "k", "left_semi")
    found = rows_with_keys(big, keys, "k", max_rows=10, bits=1 << 17)
    assert same_rows(found, expected)
    assert "bit_or" in plan_of(found, capsys)


def test_connected_groups_move_links_three_times_a_step(spark, capsys, monkeypatch):
    rng = random.Random(5)
    links = ([(i, i + 1) for i in range(40)] + [(500, i) for i in range(100, 140)] + [(7, 7), (900, 900), (41, 40), (40, 41)]
             + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)])
    lowest = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in lowest:
        for a, b in links:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    kind, moves = type(spark.range(1)), []
    store = kind.checkpoint

    def spy(df, *options):
        moves.append(plan_of(df, capsys).count("Exchange hashpartitioning"))
        return store(df, *options)

    monkeypatch.setattr(kind, "checkpoint", spy)
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(lowest.items())
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
    assert max(moves) <= 4  # the smallest neighbours move as well
