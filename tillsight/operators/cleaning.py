"""Cleaning: missing values, redundant columns, renames and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.measures import clean_double
from tillsight.functions.quantiles import group_median
from tillsight.functions.small import join_small


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given (default: all floating) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: clean_double(F.col(c)) for c in columns}) if columns else df


def impute_group_median(df: DataFrame, column: str, by: str | list[str],
                        fitted_on: DataFrame | None = None, weight: str | None = None) -> DataFrame:
    """Fill nulls in ``column`` with the exact median of its group.

    Present values never change. A row whose group key is null, or whose group
    has no value, keeps its null. The medians are aggregated per group, then
    joined back (broadcast when the group count is small), so the rows are
    never shuffled by a skewed group key. If the values are counted already, the medians come from
    that table, ``fitted_on``, whose column ``weight`` says how often each occurs.
    """
    by = [by] if isinstance(by, str) else list(by)
    medians = group_median(df if fitted_on is None else fitted_on, column, by, out="_median", weight=weight).select(*by, "_median")
    filled = join_small(df, medians, by, "left")
    return filled.withColumn(column, F.coalesce(F.col(column), F.col("_median"))).select(*df.columns)


def columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: whether ``a`` equals ``b`` on every row; a null on either side is a mismatch."""
    mismatch = F.count_if(~F.coalesce(F.col(a) == F.col(b), F.lit(False)))
    return df.agg(mismatch.alias("n_mismatch")).select(
        (F.col("n_mismatch") == 0).alias("all_equal"), "n_mismatch")


def drop_redundant(df: DataFrame, column: str, duplicate_of: str | None = None) -> DataFrame:
    """Drop ``column``; with ``duplicate_of``, first insist that the two always agree."""
    if duplicate_of is not None:
        n = columns_equal(df, column, duplicate_of).first()["n_mismatch"]
        if n:
            raise ValueError(f"{column} differs from {duplicate_of} on {n} rows; not dropped")
    return df.drop(column)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, for instance to make a source header SQL-safe."""
    return df.withColumnsRenamed(mapping)


def dedupe(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; for keys whose repeats are exact copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))
