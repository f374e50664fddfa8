"""Publishing a DataFrame as a named catalog table that SQL can query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.operators.cleaning import rename_columns
from tillsight.session import work_path


def publish_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  location: str | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Create or replace the catalog table ``name`` with ``df``; return the table read by name.

    The table is stored as Parquet at ``location`` (by default a folder named
    after the table in the shared working folder), so it survives the session
    and a later session replaces it rather than failing on the existing files.
    Queries on it prune columns and push filters into the scan; ``partition_by``
    adds directory partitions for slicer columns that are filtered often. ``rename``
    gives columns other names first, such as headers that SQL only takes in quotes.
    """
    spark = df.sparkSession
    path = location or work_path(spark, "tables", name)
    df = rename_columns(df, rename or {})
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
