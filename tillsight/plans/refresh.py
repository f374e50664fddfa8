"""Reports that belong together: every run stores a whole new set, and readers see all of it or none."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import dashboard, reports, views
from tillsight.operators.history import apply_amendments
from tillsight.plans.prepare import prepare_transactions
from tillsight.session import work_path
from tillsight.sources import tables

#: One row per table of every finished run. ``place`` is the folder of the run's tables.
FINISHED = "run bigint, place string, table_name string, n_rows bigint"


def nightly_refresh(spark: SparkSession, folder: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Bring corrections and deletions into every report; one row per stored table: ``table_name``, ``n_rows``.

    The cleaned table is rebuilt from the purchases with all changes applied, each purchase once. The
    ten business answers and both datasets of the saved views are drawn from that stored table. A run
    writes into a folder of its own and is entered in the list of finished runs last, in one file. So
    readers (:func:`refreshed_table`) change over to all its tables at once, and a run that fails
    leaves them as they were. Folders of earlier runs stay until an operator removes them.
    """
    home = out or work_path(spark, "nightly_refresh")
    place = f"{home}/{uuid.uuid4().hex}"
    serving = apply_amendments(tables.purchases(spark, folder), tables.purchase_amendments(spark, folder)).checkpoint()
    prepare_transactions(serving, time_column="updated_at").write.parquet(f"{place}/transactions")
    tx, saved = spark.read.parquet(f"{place}/transactions"), tables.saved_views(spark, folder)
    results = {name: build(tx) for name, build in reports.BUSINESS_QUERIES.items()} | {
        "saved_view_kpis": dashboard.saved_view_kpis(tx, saved), "saved_view_scatter": views.view_scatter(tx, saved)}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda name: results[name].write.parquet(f"{place}/{name}"), results))

    run = (_finished(spark, home).agg(F.max("run")).first()[0] or 0) + 1
    counts = None
    for name in ["transactions", *results]:
        count = spark.read.parquet(f"{place}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(run).cast("bigint").alias("run"), F.lit(place).alias("place"), F.lit(name).alias("table_name"), "n_rows")
        counts = count if counts is None else counts.unionByName(count)
    counts.coalesce(1).write.mode("append").parquet(f"{home}/finished")
    return _finished(spark, home).where(F.col("place") == place).select("table_name", "n_rows")


def refreshed_table(spark: SparkSession, name: str, out: str | None = None) -> DataFrame:
    """A table of the last finished refresh, such as ``transactions`` or ``revenue_by_gender``."""
    last = _finished(spark, out or work_path(spark, "nightly_refresh")).agg(F.max(F.struct("run", "place"))).first()[0]
    if last is None:
        raise LookupError("no refresh has finished yet")
    return spark.read.parquet(f"{last['place']}/{name}")


def _finished(spark: SparkSession, home: str) -> DataFrame:
    try:
        return spark.read.schema(FINISHED).parquet(f"{home}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINISHED)
