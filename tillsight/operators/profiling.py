"""Profiling and data-quality summaries, each computed on Spark and returned as a table.

Every profile scans the table once: per-column measures are gathered in a single
aggregate and turned into one row per column afterwards; only those per-column
summaries ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import labels
from tillsight.functions.measures import clean_double, pct
from tillsight.functions.quantiles import SMALL_DISTINCT, exact_quantiles, group_median
from tillsight.operators.features import QUARTILES, fit_quantile_edges

#: Different values that one task counts when a column has many.
TASK_CELLS = 1_000_000
NUMERIC = (T.IntegralType, T.FractionalType)


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null (for floating columns)."""
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return clean_double(F.col(name))
    return F.col(name)


def _rows(df: DataFrame, cells: list[Column]) -> DataFrame:
    """One aggregate holding one struct per column, exploded into one row per column."""
    return df.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, n: int = 5, order_by: str | list[str] = "purchase_id",
            columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, not a full sort)."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.select(*(columns or df.columns)).orderBy(*order).limit(n)


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, type and present-value count of every column."""
    cells = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                      F.count(_present(df, f.name)).alias("n_non_null"))
             for i, f in enumerate(df.schema.fields)]
    return _rows(df, cells)


def null_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column."""
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.count_if(_present(df, c).isNull()).alias("n_null")) for c in df.columns]
    out = _rows(df, cells)
    return out.where(F.col("n_null") > 0) if only_missing else out


def _cell(df: DataFrame, name: str) -> tuple[str, Column]:
    """The column's present value as one of three types, with the name of that type."""
    kind, v = df.schema[name].dataType, _present(df, name)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return "bigint", F.unix_micros(v.cast("timestamp"))
    kind = "bigint" if isinstance(kind, T.IntegralType) else "double" if isinstance(kind, T.FractionalType) else "string"
    return kind, v.cast(kind)


def profile_columns(df: DataFrame, small_distinct: int = SMALL_DISTINCT) -> DataFrame:
    """Type, present, missing and distinct counts of every column.

    One scan counts present values and estimates the distinct ones. For the exact distinct counts each
    row becomes one narrow (column, value) cell per column. Cells of columns with up to ``small_distinct``
    values are reduced where they are read. In other columns values hardly repeat there, so their
    cells are dealt out by value first, to so many tasks that each holds about ``TASK_CELLS`` of them.
    """
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)), *[F.count(_present(df, f.name)) for f in fields],
                   *[F.approx_count_distinct(_present(df, f.name), 0.05) for f in fields]).first()
    n_rows, present, estimates = stats[0], stats[1:len(fields) + 1], stats[len(fields) + 1:]
    profile = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString().lower(), present[i], n_rows - present[i]) for i, f in enumerate(fields)],
        "i int, column_name string, data_type string, n_non_null bigint, n_null bigint")

    def cells(columns: list[int]) -> DataFrame:
        found = {i: _cell(df, fields[i].name) for i in columns}
        kinds = sorted({kind for kind, _ in found.values()})
        cell = F.array(*[F.struct(F.lit(i).alias("i"), *[(v if kind == k else F.lit(None).cast(k)).alias(k) for k in kinds])
                         for i, (kind, v) in found.items()])
        return df.select(F.inline(cell)).where(reduce(Column.__or__, [F.col(k).isNotNull() for k in kinds]))

    few = [i for i, n in enumerate(estimates) if 0 < n <= small_distinct]
    many = [i for i, n in enumerate(estimates) if n > small_distinct]
    values = [cells(few)] if few else []
    if many:
        dealt = cells(many)
        values.append(dealt.repartition(1 + sum(estimates[i] for i in many) // TASK_CELLS, *dealt.columns))
    counts = [v.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct")) for v in values]
    if not counts:
        return profile.select("column_name", "data_type", "n_non_null", "n_null", F.lit(0).cast("bigint").alias("n_distinct"))
    return (profile.join(F.broadcast(reduce(DataFrame.unionByName, counts)), "i", "left").orderBy("i")
            .select("column_name", "data_type", "n_non_null", "n_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")))


def describe_numeric(df: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column.

    Quartiles interpolate between order statistics. ``exact=False`` takes them
    from ``percentile_approx`` (rank error 1/accuracy) in the same single scan.
    """
    spark = df.sparkSession
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    present = df.select(*[_present(df, c).cast("double").alias(c)
                          if not isinstance(df.schema[c].dataType, T.IntegralType)
                          else F.col(c) for c in cols])
    exprs = []
    for c in cols:
        v = F.col(c)
        exprs += [F.count(v), F.avg(v), F.stddev_samp(v), F.min(v).cast("double"),
                  F.max(v).cast("double")]
        if not exact:
            exprs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>"))
    stats = present.agg(*exprs).first()
    quartiles = exact_quantiles(present, cols, [0.25, 0.5, 0.75]) if exact else {}
    width = 5 if exact else 6
    rows = []
    for i, c in enumerate(cols):
        n, mean, std, lo, hi = stats[i * width: i * width + 5]
        qs = quartiles[c] if exact else (stats[i * width + 5] or [None] * 3)
        rows.append((c, n, mean, std, lo, *[None if q is None else float(q) for q in qs], hi))
    return spark.createDataFrame(rows, "column_name string, n bigint, mean double, std double, "
                                       "min double, p25 double, p50 double, p75 double, max double")


def describe_categorical(df: DataFrame) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its count per text column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p"))
    counts = (pairs.where(F.col("p.value").isNotNull())
              .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("k")))
    summary = counts.groupBy("column_name").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct(-F.col("k"), F.col("value"))).alias("top"),
        F.max("k").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(summary, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
                    "top", F.col("freq").cast("bigint").alias("freq")))


def value_counts(df: DataFrame, column: str, declared: list[str] | None = None) -> DataFrame:
    """Row count per present value, largest first; declared labels appear even when absent."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    if declared:
        names = df.sparkSession.createDataFrame([(v,) for v in dict.fromkeys(declared)],
                                                "value string")
        counts = (counts.join(names, "value", "full")
                  .select("value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("value"))


def label_shares(df: DataFrame, column: str, declared: list[str], places: int = 1) -> DataFrame:
    """For each declared label in order: its row count and percentage of all rows.

    The total runs over the small per-value count table (undeclared values and
    null included), so the rows are scanned once and nothing is cross-joined.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(i, v) for i, v in enumerate(declared)], "_i int, label string")
    counts = df.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    n = F.coalesce("n", F.lit(0))
    return (names.join(counts, "label", "full")
            .withColumn("_total", F.sum("n").over(everything))
            .where(F.col("_i").isNotNull())
            .select("label", n.cast("bigint").alias("n"), pct(n, F.col("_total"), places).alias("pct"),
                    "_i")
            .orderBy("_i").drop("_i"))


def category_rating_medians(df: DataFrame, value: str = "rating", by: str = "category") -> DataFrame:
    """Per present group: rated and unrated rows and the exact median used for filling."""
    v = _present(df, value)
    clean = df.select(F.col(by), v.alias(value)).where(F.col(by).isNotNull())
    counts = clean.groupBy(by).agg(F.count(value).alias("n_rated"),
                                   F.count_if(F.col(value).isNull()).alias("n_missing"))
    medians = group_median(clean, value, by, out="median_rating").select(by, "median_rating")
    return counts.join(medians, by, "left")


def imputation_counts(raw: DataFrame, prepared: DataFrame, column: str = "rating") -> DataFrame:
    """Missing values before (null or NaN) and after filling.

    Both tables are counted by one aggregate over their union, so each side is
    partially aggregated where it lies and no join is needed.
    """
    none = F.lit(None).cast("boolean")
    before = raw.select(_present(raw, column).isNull().alias("_before"), none.alias("_after"))
    after = prepared.select(none.alias("_before"), F.col(column).isNull().alias("_after"))
    return before.unionByName(after).agg(F.count_if(F.col("_before")).alias("n_null_before"),
                                         F.count_if(F.col("_after")).alias("n_null_after"))


def quartile_edges(df: DataFrame, column: str = "age",
                   band_labels: list[str] = labels.AGE_BANDS) -> DataFrame:
    """The five quartile edges and the band each one closes (the first closes none)."""
    edges = fit_quantile_edges(df.select(_present(df, column).alias(column)), column, QUARTILES)
    rows = [(q, float(e), None if i == 0 else band_labels[i - 1])
            for i, (q, e) in enumerate(zip(QUARTILES, edges))]
    return df.sparkSession.createDataFrame(rows, "q double, edge double, band string")


def unmapped_labels(df: DataFrame, column: str = "purchase_frequency",
                    mapped=tuple(labels.FREQUENCY_DAYS)) -> DataFrame:
    """Values (null included) that the mapping does not cover, with their counts."""
    c = F.col(column)
    return (df.where(~F.coalesce(c.isin(*mapped), F.lit(False)))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("value").asc_nulls_first()))


def tier_rule_conflicts(df: DataFrame) -> DataFrame:
    """Rows whose tier differs between the feature rule and the report rule."""
    prev = F.col("previous_purchases")
    return (df.select("purchase_id", "previous_purchases",
                      labels.feature_tier(prev).alias("feature_tier"),
                      labels.report_tier(prev).alias("report_tier"))
            .where(F.col("feature_tier") != F.col("report_tier")))

