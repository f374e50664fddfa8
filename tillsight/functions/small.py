"""Broadcast only what is proven small.

An aggregate's size is unknown to the planner until it runs, so a join against
it would shuffle the large side. These helpers run the small side once, check
its row count against a bound, and hand back a broadcastable local table, or
None when the bound is exceeded so that the caller takes a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
#: Bits of the table that stands for many keys, and how many of its 64-bit words share a row.
KEY_BITS = 1 << 27
ROW_WORDS = 1024


def bounded_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
    """All rows of ``df`` if there are at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def local_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` computed once and held as a local table, or None if it is too large."""
    rows = bounded_rows(df, max_rows)
    return None if rows is None else df.sparkSession.createDataFrame(rows, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` computed once and marked for broadcast, or None if it is too large."""
    local = local_if_small(df, max_rows)
    return None if local is None else F.broadcast(local)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with an aggregate that is usually small.

    Broadcast when the row count is within ``max_rows``; otherwise a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    local = broadcast_if_small(small, max_rows)
    return big.join(local if local is not None else small, on, how)


def rows_with_keys(big: DataFrame, keys: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS,
                   bits: int = KEY_BITS) -> DataFrame:
    """The rows of ``big`` whose ``key`` is among ``keys``, a table of that one column.

    Up to ``max_rows`` keys are broadcast. Of more keys, each sets the bit that its hash names in a table of
    fixed size. Rows whose bit is not set are left out where they are read, so that
    only the wanted rows and a few others are shuffled to meet the keys themselves.
    """
    local = broadcast_if_small(keys, max_rows)
    if local is not None:
        return big.join(local, key, "left_semi")
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    unset = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = (keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
             .unionByName(unset).groupBy("word").agg(F.bit_or("bits").alias("bits")))
    table = (words.groupBy(F.floor(F.col("word") / ROW_WORDS).alias("_row"))
             .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words")))
    is_set = F.call_function("shiftright", F.col("_words")[(word % ROW_WORDS).cast("int")], bit).bitwiseAND(F.lit(1)) == 1
    likely = (big.withColumn("_row", F.floor(word / ROW_WORDS)).join(F.broadcast(table), "_row")
              .where(is_set).select(*big.columns))
    return likely.join(keys, key, "left_semi")
