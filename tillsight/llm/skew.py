"""Joins with a table of keys when a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least one in so many of all rows is hot, so there are no more hot keys than this.
HOT_SHARE = 1000


def join_keys(rows: DataFrame, keys: DataFrame, key: str, share: int = HOT_SHARE) -> DataFrame:
    """``rows`` joined with ``keys``, which has every key once and its count of rows as ``n``.

    Hot keys are broadcast: at most ``share`` of them exist, whatever the size of
    the table. No task of the shuffle join for all other keys gets more than one in
    ``share`` of the rows by any one key. Rows with a null key are left out.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * share >= total
    often = F.broadcast(keys.where(hot).drop("n"))
    return (rows.join(often, key)
            .unionByName(rows.join(often.select(key), key, "left_anti").join(keys.where(~hot).drop("n"), key)))
