"""Streaming sources: folders of arriving Parquet files, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight import schema


def file_stream(spark: SparkSession, path: str, declared: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """New Parquet files under ``path`` (and its subfolders if ``recursive``) as a stream."""
    reader = spark.readStream.schema(declared).option("latestFirst", False)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def purchase_stream(spark: SparkSession, path: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Arriving purchases."""
    return file_stream(spark, path, schema.PURCHASES, glob, max_files_per_trigger, recursive)


def amendment_stream(spark: SparkSession, path: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Arriving changes of the change feed."""
    return file_stream(spark, path, schema.PURCHASE_AMENDMENTS, glob, max_files_per_trigger,
                       recursive)


def upload_line_stream(spark: SparkSession, path: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Arriving uploaded lines."""
    return file_stream(spark, path, schema.UPLOAD_LINES, glob, max_files_per_trigger, recursive)
