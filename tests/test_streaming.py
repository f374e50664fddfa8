"""Streaming jobs survive stops, restarts and replays and end at the batch result."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows, same_rows
from tillsight.operators.history import apply_amendments, dedupe_purchases
from tillsight.plans import streams
from tillsight.sources import tables
from tillsight.streaming import jobs
from tillsight.streaming.sources import amendment_stream, purchase_stream


def _write_parts(df, order_col, folder, n_parts):
    """Split ``df`` into ``n_parts`` files by ``order_col`` (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    for i in range(1, n_parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{folder}/part{i:03d}")


@pytest.fixture(scope="module")
def purchases(spark):
    return tables.purchases(spark, data_dir("sf0.001"))


def _run_in_two_stops(spark, tmp, purchases, start):
    """Feed half the files, stop, feed the rest plus late replays, restart."""
    src = f"{tmp}/src"
    _write_parts(purchases, "received_at", f"{tmp}/staged", 6)
    for i in (1, 2, 3):
        shutil.copytree(f"{tmp}/staged/part{i:03d}", f"{src}/part{i:03d}")
    stream = purchase_stream(spark, src, max_files_per_trigger=1, recursive=True)
    jobs.run(start(stream))
    for i in (4, 5, 6):
        shutil.copytree(f"{tmp}/staged/part{i:03d}", f"{src}/part{i:03d}")
    # Made-up late replays: copies of already delivered purchases, sent again at the end.
    purchases.orderBy("purchase_id").limit(40).coalesce(1).write.parquet(f"{src}/part999")
    stream = purchase_stream(spark, src, max_files_per_trigger=2, recursive=True)
    jobs.run(start(stream))


def test_ingest_lands_each_purchase_once(spark, scratch_dir, purchases):
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _run_in_two_stops(spark, scratch_dir, purchases,
                      lambda s: jobs.start_ingest_purchases(s, table, ckpt))
    landed = spark.read.parquet(table)
    assert landed.count() == landed.select("purchase_id").distinct().count()
    assert same_rows(landed, dedupe_purchases(purchases))
    # A rerun with nothing new adds nothing.
    jobs.run(jobs.start_ingest_purchases(
        purchase_stream(spark, f"{scratch_dir}/src", recursive=True), table, ckpt))
    assert spark.read.parquet(table).count() == landed.count()


@pytest.mark.parametrize("build", [jobs.daily_category_revenue, jobs.running_kpis, jobs.tier_counts])
def test_aggregates_after_restarts_equal_batch(spark, scratch_dir, purchases, build):
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _run_in_two_stops(spark, scratch_dir, purchases,
                      lambda s: jobs.start_aggregate(build(s), table, ckpt))
    assert same_rows(jobs.latest_result(spark, table, build(purchases).schema), build(purchases))


def test_change_feed_in_any_order_with_replays(spark, scratch_dir, purchases):
    changes = tables.purchase_amendments(spark, data_dir("sf0.001"))
    src, log, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    # Arrival order opposite to change order, and the whole feed sent twice.
    _write_parts(changes, F.col("change_id").desc(), f"{src}/a", 4)
    jobs.run(jobs.start_change_log(amendment_stream(spark, src, max_files_per_trigger=1,
                                                    recursive=True), log, ckpt))
    _write_parts(changes, "change_id", f"{src}/b", 3)
    jobs.run(jobs.start_change_log(amendment_stream(spark, src, max_files_per_trigger=1,
                                                    recursive=True), log, ckpt))
    serving = jobs.serving_from_log(dedupe_purchases(purchases), spark.read.parquet(log))
    expected = apply_amendments(purchases, changes)
    assert rows(serving.groupBy().count()) == rows(expected.groupBy().count())
    assert same_rows(serving, expected)


def test_change_log_compacts_while_running(spark, scratch_dir, purchases):
    changes = tables.purchase_amendments(spark, data_dir("sf0.001"))
    src, log, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    serving = f"{scratch_dir}/serving"
    _write_parts(changes, "changed_at", src, 4)
    base = dedupe_purchases(purchases)
    jobs.run(jobs.start_change_log(amendment_stream(spark, src, max_files_per_trigger=1,
                                                    recursive=True), log, ckpt,
                                   base=base, serving=serving, compact_every=2))
    # Four batches, compacted after the second and the fourth: the snapshot is current.
    assert same_rows(spark.read.parquet(serving), apply_amendments(purchases, changes))


def test_entry_points_read_a_table_that_grows_as_a_folder(spark, scratch_dir, purchases):
    changes = tables.purchase_amendments(spark, data_dir("sf0.001"))
    half = F.col("purchase_id") % 2
    entry_points = [streams.stream_ingest_purchases, streams.stream_running_kpis, streams.stream_tier_counts,
                    streams.stream_daily_category_revenue, streams.stream_amendments_upsert]
    for part in (0, 1):
        for name, df in (("purchases", purchases), ("purchase_amendments", changes)):
            df.where(half == part).repartition(2).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
        got = [job(spark, scratch_dir, out=f"{scratch_dir}/out/{i}") for i, job in enumerate(entry_points)]
    expected = [dedupe_purchases(purchases), jobs.running_kpis(purchases), jobs.tier_counts(purchases),
                jobs.daily_category_revenue(purchases), apply_amendments(purchases, changes)]
    for have, want in zip(got, expected):
        assert same_rows(have.select(want.columns), want)


def test_aggregates_of_an_empty_table_are_complete(spark, scratch_dir, purchases):
    purchases.limit(0).write.parquet(f"{scratch_dir}/purchases.parquet")
    for job, build in ((streams.stream_tier_counts, jobs.tier_counts), (streams.stream_running_kpis, jobs.running_kpis),
                       (streams.stream_daily_category_revenue, jobs.daily_category_revenue)):
        got = job(spark, scratch_dir, out=f"{scratch_dir}/out/{job.__name__}")
        expected = build(purchases.limit(0))
        assert got.columns == expected.columns and same_rows(got, expected)
