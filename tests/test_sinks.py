"""Sinks replace what they wrote before and lose no row or value on the way back."""

from __future__ import annotations

import os

from tests.conftest import data_dir, same_rows
from tillsight.plans import jobs
from tillsight.sources.catalog import publish_table
from tillsight.sources.csv import read_csv


def test_catalog_table_replaced_not_appended(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, s string")
    publish_table(df, "sink_check")
    back = publish_table(df, "sink_check")
    assert same_rows(back, df)
    assert same_rows(spark.sql("SELECT * FROM sink_check"), df)


def test_csv_export_twice_same_rows(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "export")
    first = jobs.export_transactions_csv(spark, folder, out).collect()
    second = jobs.export_transactions_csv(spark, folder, out)
    assert same_rows(second, first)
    assert same_rows(second, jobs.transactions(spark, folder))
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as f:
                assert f.read(3) == b"\xef\xbb\xbf"


def test_ingest_rerun_lands_nothing_twice(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "ingest")
    first = jobs.ingest_csv_uploads(spark, folder, out).count()
    jobs.ingest_csv_uploads(spark, folder, out)
    assert spark.read.parquet(os.path.join(out, "landed")).count() == first


def test_validation_splits_rows(spark, scratch_dir):
    from tillsight.operators import quality
    from tillsight.sources import tables
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "validation")
    failed = jobs.purchase_validation(spark, folder, out)
    passed, quarantined = jobs.validation_outputs(spark, out)
    raw = tables.purchases(spark, folder)
    catalog = tables.item_catalog(spark, folder)
    assert failed.count() == quarantined.count() > 0
    assert quality.purchase_violations(passed, catalog).count() == 0
    passed_ids = {r[0] for r in passed.select("purchase_id").collect()}
    failed_ids = {r[0] for r in quarantined.select("purchase_id").collect()}
    assert not passed_ids & failed_ids
    assert passed_ids | failed_ids == {r[0] for r in raw.select("purchase_id").collect()}


def test_published_columns_can_be_renamed(spark):
    df = spark.createDataFrame([(20,), (None,)], "`消费金额(美元)` bigint")
    publish_table(df, "sink_renamed", rename={"消费金额(美元)": "amount_usd"})
    assert same_rows(spark.sql("SELECT amount_usd FROM sink_renamed"), df)


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("n,text\n" + "".join(f'{i},"line ""{i}"""\n' for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = read_csv(spark, path, spark.createDataFrame([], "n bigint, text string").schema)
        assert df.rdd.getNumPartitions() > 5
        assert {tuple(r) for r in df.collect()} == {(i, f'line "{i}"') for i in range(50_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
