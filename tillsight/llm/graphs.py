"""Connected groups of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node connected with each node: ``node``, ``component``, for links (a, b).

    Large-star and small-star steps rewire every node to the smallest
    neighbour of its neighbourhood until all links point at the smallest node
    of their group; the number of steps grows with the logarithm of the longest
    path. Only minima are gathered per node, so a node may have any number of
    links. Nodes without links are absent.
    """
    star = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        # All links lead from the greater node u to the smaller node v.
        lowest = star.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = star.join(lowest, "v", "left").select("u", F.coalesce("m", "v").alias("v"), F.col("m").isNotNull().alias("moved"))
        small = large.withColumn("m", F.min("v").over(Window.partitionBy("u"))).distinct()
        moved = (F.col("moved") | (F.col("v") != F.col("m"))).alias("moved")
        pair = lambda u, v: F.struct(u.alias("u"), v.alias("v"), moved)
        star = (small.select(F.inline(F.array(pair(F.col("u"), F.col("m")), pair(F.col("v"), F.col("m")))))
                .where("u != v").checkpoint())
        settled = star.where("moved").isEmpty()
        star = star.select("u", "v")
        if settled:
            break
    roots = star.select(F.col("v").alias("u"), "v").distinct()
    return star.union(roots).toDF("node", "component")
