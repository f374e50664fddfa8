"""Readers of the raw tables, each with its declared schema.

A declared schema means no inference pass over the data and a stable column
order; Parquet then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight import schema


def _read(spark: SparkSession, folder: str, name: str, declared: T.StructType) -> DataFrame:
    return spark.read.schema(declared).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has task slots.

    A table held in one unsplittable file (one Parquet row group) is read by a
    single task, and every step before the first shuffle would run on one
    core. Such an input is small by construction, so a round-robin spread
    costs little; a large table arrives in many splits and is left untouched.
    Worth it only ahead of CPU-heavy row work such as parsing text lines.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as received: one row per delivery, so a purchase may appear twice."""
    return _read(spark, folder, "purchases", schema.PURCHASES)


def purchase_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed: upserts carry the full new image, deletes carry none."""
    return _read(spark, folder, "purchase_amendments", schema.PURCHASE_AMENDMENTS)


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files, one row per physical line."""
    return _read(spark, folder, "upload_lines", schema.UPLOAD_LINES)


def saved_views(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard slicer selections saved by analysts."""
    return _read(spark, folder, "saved_views", schema.SAVED_VIEWS)


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The item master."""
    return _read(spark, folder, "item_catalog", schema.ITEM_CATALOG)
