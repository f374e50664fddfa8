"""CSV files: reading with header names and missing-value tokens, writing with a byte order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import labels

BOM = "\ufeff"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Rows of one CSV file at most.
FILE_ROWS = 250_000
_QUOTING = {"quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str, bom: bool = True, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files, replacing what was there.

    Every part file starts with its own header; with ``bom`` that header starts
    with U+FEFF, so each file carries a byte order mark. Quotes inside fields are
    doubled, null is an empty field, outer spaces are kept and timestamps are
    ISO 8601 in UTC. No file has more than ``file_rows`` rows, since a file whose fields
    may hold line breaks is read by a single task.
    """
    out = df
    if bom and df.columns:
        out = df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    (out.write.mode("overwrite")
     .option("header", True).options(**_QUOTING).option("maxRecordsPerFile", file_rows)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC").option("encoding", "UTF-8")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens=tuple(labels.NULL_TOKENS), trim_tokens: bool = True,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header row, matching columns to ``schema`` by name.

    All fields are read as text first; a leading byte order mark is dropped from
    the first header; a field equal to one of ``null_tokens`` (after trimming
    outer spaces when ``trim_tokens``) becomes null; then each schema column is
    cast by name. Columns the schema does not name pass through as text.
    Without a schema, types are inferred.

    A large file is read by many tasks, which split it at line ends. With
    ``multi_line`` a quoted field may hold line breaks, and each file is read by one task.
    """
    reader = (spark.read.option("header", True).options(**_QUOTING).option("multiLine", multi_line)
              .option("timeZone", "UTC")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
        return df.withColumnsRenamed({c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)})
    raw = reader.option("inferSchema", False).csv(path)
    raw = raw.withColumnsRenamed({c: c.lstrip(BOM) for c in raw.columns if c.startswith(BOM)})

    def cleaned(name: str):
        c = F.col(f"`{name}`")
        probe = F.trim(c) if trim_tokens else c
        return F.when(probe.isin(*null_tokens), F.lit(None)).otherwise(c)

    typed = [cleaned(f.name).cast(f.dataType).alias(f.name) if f.name in raw.columns
             else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*typed, *extra)
