"""Streaming jobs: landing, running aggregates, upload parsing and change-feed upserts.

Each ``start_*`` function wires a stream to its sink and returns the running
query; ``trigger`` defaults to ``availableNow`` (drain what has arrived, then
stop), and a long-running deployment passes ``{"processingTime": "1 minute"}``.
State that must outlive the data (the purchase ids already landed) lives in the
state store, which ``build_session`` points at RocksDB so it spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tillsight.functions import labels
from tillsight.functions.measures import MICRO, clean_double, micro_units, ratio_round
from tillsight.operators.history import MICROS_PER_DAY, latest_changes, merge_changes, utc_date
from tillsight.sources import uploads

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replayed batch replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, shape: StructType) -> DataFrame:
    """What ``_write_batch`` has written, with ``batch_id``; no rows if all batches were empty."""
    return spark.read.schema(StructType([*shape.fields, StructField("batch_id", IntegerType())])).parquet(path)


def latest_result(spark: SparkSession, path: str, shape: StructType) -> DataFrame:
    """The newest complete result that a streaming aggregate has written to ``path``; no rows if all were empty."""
    results = read_batches(spark, path, shape)
    return results.where(F.col("batch_id") == results.agg(F.max("batch_id")).first()[0]).drop("batch_id")


# ---- purchases ---------------------------------------------------------------------------

def start_ingest_purchases(purchases: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Land each purchase id once; a repeat arriving at any later time is dropped.

    The file sink records every committed batch in its own log, so a batch
    replayed after a failure is never landed twice.
    """
    landed = purchases.dropDuplicates(["purchase_id"])
    writer = (landed.writeStream.format("parquet").outputMode("append").option("path", table))
    return _start(writer, checkpoint, trigger)


def daily_category_revenue(purchases: DataFrame) -> DataFrame:
    """Per UTC purchase day and category: on-time purchases, their revenue, and late ones.

    A purchase is on time when it arrives before the start of the third UTC
    day after its purchase day; later arrivals only count in ``n_too_late``.
    """
    day = utc_date(F.col("purchased_at"))
    deadline = (F.unix_date(day).cast("bigint") + 3) * MICROS_PER_DAY
    on_time = F.unix_micros("received_at") < deadline
    return (purchases.dropDuplicates(["purchase_id"])
            .groupBy(day.alias("purchase_date"), "category")
            .agg(F.count_if(on_time).alias("n_orders"),
                 F.sum(F.when(on_time, F.col("amount_usd"))).alias("total_revenue"),
                 F.count_if(~on_time).alias("n_too_late")))


def running_kpis(purchases: DataFrame) -> DataFrame:
    """Distinct purchases, revenue, mean order value and mean raw rating so far."""
    rating = clean_double(F.col("rating"))
    partial = purchases.dropDuplicates(["purchase_id"]).agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount_usd").alias("total_revenue"),
        F.count("amount_usd").alias("_amount_n"), F.sum(micro_units(rating)).alias("_rating_micro"),
        F.count(rating).alias("_rating_n"))
    return partial.select(
        "n_purchases", "total_revenue",
        ratio_round(F.col("total_revenue"), F.col("_amount_n"), 2).alias("avg_order_value"),
        ratio_round(F.col("_rating_micro"), F.col("_rating_n") * MICRO, 2).alias("avg_rating"))


def tier_counts(purchases: DataFrame) -> DataFrame:
    """Distinct purchases per customer tier (the feature rule) so far."""
    return (purchases.dropDuplicates(["purchase_id"])
            .groupBy(labels.feature_tier(F.col("previous_purchases")).alias("customer_tier"))
            .agg(F.count(F.lit(1)).alias("n_purchases")))


def start_aggregate(aggregate: DataFrame, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the current result of a streaming aggregate in ``table`` (see ``latest_result``).

    The aggregate's state is keyed by its groups (days and categories, tiers),
    which grow with time, not with the data. Each trigger writes the small result
    beside the earlier ones, so readers always find a whole one, and a replayed
    batch writes its own again.
    """
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(
        lambda result, batch_id: _write_batch(result, table, batch_id))
    return _start(writer, checkpoint, trigger)


# ---- uploads -----------------------------------------------------------------------------

def start_upload_ingest(lines: DataFrame, home: str, trigger: dict | None = None) -> StreamingQuery:
    """Land parsed upload rows in ``home``/table and set rejected lines aside in ``home``/rejects.

    Lines and headers may arrive in any order and any time apart. Each batch
    stores its headers, matches its lines with all headers so far, and keeps
    lines without one waiting; waiting lines are matched with the headers that
    later batches bring. Everything a batch writes is in its own partition, so
    a replay after a failure replaces it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        headers = uploads.headers(batch)
        _write_batch(headers, f"{home}/headers", batch_id)
        stored = read_batches(spark, f"{home}/headers", headers.schema).where(F.col("batch_id") <= batch_id)
        known = stored.drop("batch_id", "uploaded_at")
        fresh = stored.where(F.col("batch_id") == batch_id).drop("batch_id", "uploaded_at")
        data = batch.where(F.col("line_no") > 1)
        _write_batch(data.join(known, "upload_id", "left_anti"), f"{home}/waiting", batch_id)
        waiting = (read_batches(spark, f"{home}/waiting", batch.schema)
                   .where(F.col("batch_id") < batch_id).drop("batch_id"))
        parsed = uploads.parse_known(data, known).unionByName(uploads.parse_known(waiting, fresh)).persist()
        _write_batch(parsed.where(F.col("reason").isNull()).drop("reason"), f"{home}/table", batch_id)
        _write_batch(parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason"),
                     f"{home}/rejects", batch_id)
        parsed.unpersist()
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(write), f"{home}/checkpoint", trigger)


# ---- change feed -------------------------------------------------------------------------

def start_change_log(changes: DataFrame, log: str, checkpoint: str,
                     trigger: dict | None = None, base: DataFrame | None = None,
                     serving: str | None = None, compact_every: int | None = None
                     ) -> StreamingQuery:
    """Record arriving changes, one partition per micro-batch (a replay rewrites its own).

    Within a batch each purchase keeps only its winning change, so the log
    grows with the number of changed purchases per batch, not with repeats.
    The serving table is read merge-on-read (``serving_from_log``); with
    ``base``, ``serving`` and ``compact_every`` the job also rewrites the
    compacted serving table every ``compact_every`` batches, so a job that runs
    for months keeps a current snapshot without rewriting it on every batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(latest_changes(batch), log, batch_id)
        if serving and base is not None and compact_every and (batch_id + 1) % compact_every == 0:
            compact(base, batch.sparkSession.read.parquet(log), serving)

    return _start(changes.writeStream.foreachBatch(write), checkpoint, trigger)


def serving_from_log(base: DataFrame, log: DataFrame) -> DataFrame:
    """The serving table: ``base`` with the winning change of the whole log applied.

    The winner is chosen by (changed_at, change_id) over every batch, so the
    order in which changes arrived, and any replay, cannot change the result.
    """
    return merge_changes(base, log.drop("batch_id"))


def compact(base: DataFrame, log: DataFrame, serving: str) -> None:
    """Rewrite the serving snapshot from ``base`` and the whole change log.

    A function of its inputs only, so running it again (after a replayed
    batch or a restart) writes the same table.
    """
    serving_from_log(base, log).write.mode("overwrite").parquet(serving)
