"""Streaming entry points over a folder of raw tables.

Each job reads its table as a file stream, drains what has arrived and
returns the final table it maintains. Checkpoints and sinks live under the
shared working folder, in a subfolder per job and per source folder, so a
rerun over the same source resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight import schema
from tillsight.operators.history import dedupe_purchases
from tillsight.session import work_path
from tillsight.sources import tables
from tillsight.streaming import jobs
from tillsight.streaming.sources import amendment_stream, purchase_stream, upload_line_stream


def _home(spark: SparkSession, job: str, folder: str, out: str | None) -> str:
    if out:
        return out
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", job, tag)


def _table(folder: str, name: str) -> str:
    """A path that matches the table whether it is one file or a folder that part files arrive in.

    Written as a pattern, because a file stream takes a plain path for a folder.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_ingest_purchases(spark: SparkSession, folder: str, out: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Land arriving purchases once per purchase id; the landed table."""
    home = _home(spark, "ingest_purchases", folder, out)
    source = purchase_stream(spark, _table(folder, "purchases"))
    jobs.run(jobs.start_ingest_purchases(source, f"{home}/table", f"{home}/checkpoint", trigger))
    return spark.read.schema(schema.PURCHASES).parquet(f"{home}/table")


def _aggregate(spark: SparkSession, folder: str, job: str, build, out, trigger) -> DataFrame:
    home = _home(spark, job, folder, out)
    result = build(purchase_stream(spark, _table(folder, "purchases")))
    jobs.run(jobs.start_aggregate(result, f"{home}/table", f"{home}/checkpoint", trigger))
    return jobs.latest_result(spark, f"{home}/table", result.schema)


def stream_daily_category_revenue(spark: SparkSession, folder: str, out: str | None = None,
                                  trigger: dict | None = None) -> DataFrame:
    """Daily on-time revenue per category from the purchase stream."""
    return _aggregate(spark, folder, "daily_category_revenue", jobs.daily_category_revenue, out,
                      trigger)


def stream_running_kpis(spark: SparkSession, folder: str, out: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Running headline figures over the purchase stream."""
    return _aggregate(spark, folder, "running_kpis", jobs.running_kpis, out, trigger)


def stream_tier_counts(spark: SparkSession, folder: str, out: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Running purchase count per customer tier."""
    return _aggregate(spark, folder, "tier_counts", jobs.tier_counts, out, trigger)


def stream_upload_ingest(spark: SparkSession, folder: str, out: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Parse uploaded lines as they arrive; the landed rows (rejects go to their own table)."""
    home = _home(spark, "upload_ingest", folder, out)
    source = upload_line_stream(spark, _table(folder, "upload_lines"))
    jobs.run(jobs.start_upload_ingest(source, home, trigger))
    columns = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in schema.PURCHASE_ATTRIBUTES)
    return _read_batches(spark, f"{home}/table", f"upload_id bigint, line_no int, {columns}")


def stream_upload_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The lines the upload stream set aside (after ``stream_upload_ingest`` ran)."""
    return _read_batches(spark, f"{_home(spark, 'upload_ingest', folder, out)}/rejects",
                         "upload_id bigint, line_no int, reason string")


def stream_amendments_upsert(spark: SparkSession, folder: str, out: str | None = None,
                             trigger: dict | None = None,
                             compact_every: int | None = None) -> DataFrame:
    """Apply the change feed as a stream to the serving table; the final serving table.

    The initial serving table is the purchases, one row per id. Changes land
    in an idempotent log; the serving snapshot is compacted every
    ``compact_every`` batches (if given) and always when the run drains.
    """
    home = _home(spark, "amendments_upsert", folder, out)
    base = dedupe_purchases(tables.purchases(spark, folder))
    source = amendment_stream(spark, _table(folder, "purchase_amendments"))
    jobs.run(jobs.start_change_log(source, f"{home}/changes", f"{home}/checkpoint", trigger,
                                   base=base, serving=f"{home}/serving",
                                   compact_every=compact_every))
    try:
        log = spark.read.parquet(f"{home}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], schema.PURCHASE_AMENDMENTS)
    jobs.compact(base, log, f"{home}/serving")
    return spark.read.parquet(f"{home}/serving")


def _read_batches(spark: SparkSession, path: str, shape: str) -> DataFrame:
    return jobs.read_batches(spark, path, StructType.fromDDL(shape)).drop("batch_id")
