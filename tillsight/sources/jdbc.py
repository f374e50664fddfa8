"""Relational databases over JDBC: replace a table with a DataFrame, read rows back.

Connection details come from the caller. Writes run in parallel, one connection
per partition, in batches; reads can be split on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    out = df if num_partitions is None else df.repartition(num_partitions)
    (out.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .option("truncate", False)
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, **options) -> DataFrame:
    """A table or a query result from the database.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options`` to read a large table in parallel.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    return reader.options(**options).load()


def publish_and_sample(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       n: int = 3) -> DataFrame:
    """Replace ``table`` with ``df``, check the stored row count and read ``n`` rows back."""
    write_jdbc(df, url, table, properties)
    spark = df.sparkSession
    stored = read_jdbc(spark, url, query=f"SELECT COUNT(*) AS n FROM {table}",
                       properties=properties).first()[0]
    expected = df.count()
    if int(stored) != expected:
        raise RuntimeError(f"{table} holds {stored} rows, expected {expected}")
    return read_jdbc(spark, url, table=table, properties=properties).limit(n)
