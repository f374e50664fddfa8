"""Batch jobs that run many queries over one published copy of the prepared table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import reports, views
from tillsight.plans.prepare import prepare_transactions
from tillsight.session import work_path
from tillsight.sources import tables
from tillsight.sources.catalog import publish_table


def run_business_queries(spark: SparkSession, folder: str, table: str = "transactions",
                         out: str | None = None, parallel: int = 4) -> DataFrame:
    """Publish the prepared table, answer the ten business questions and store each answer.

    The questions read the published table by name, so preparation runs once.
    They are small jobs, submitted from a few threads at once to keep the
    cluster busy. Returns one row per question: its name, answer rows and path.
    """
    publish_table(prepare_transactions(tables.purchases(spark, folder)), table)
    target = out or work_path(spark, "business_answers")

    def answer(name: str) -> tuple[str, str]:
        path = f"{target}/{name}"
        reports.BUSINESS_QUERIES[name](spark.table(table)).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        stored = list(pool.map(answer, reports.BUSINESS_QUERIES))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("query"), "n_rows", F.lit(path).alias("path"))
              for name, path in stored]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def refresh_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute every dashboard dataset of every saved view and store them in one table.

    The scatter points, by far the most rows, all belong to one page. They are written
    straight into its folder, as dealing rows out to pages sorts them first.
    """
    tx = prepare_transactions(tables.purchases(spark, folder))
    saved = tables.saved_views(spark, folder)
    target = out or work_path(spark, "dashboard_datasets")
    views.view_datasets(tx, saved).write.mode("overwrite").partitionBy("page").parquet(target)
    views.scatter_rows(tx, saved).drop("page").write.mode("append").parquet(f"{target}/page={views.SCATTER_PAGE}")
    return spark.read.parquet(target)
