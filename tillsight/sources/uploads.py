"""Uploaded CSV files, stored one physical line per row, parsed into typed purchases.

Line 1 of each upload is its header; columns are found by their Chinese header
names, so files may order them freely. Fields are split by CSV rules with a
JVM-side regular expression (a quoted field may hold commas and doubled
quotes), which also yields each line's field count. The headers are a small
table (one row per upload) that is broadcast to the lines when small enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.functions.small import join_small
from tillsight.schema import PURCHASE_ATTRIBUTES
from tillsight.sources.tables import spread_small_input

# Source header names of the purchase columns; the amount has two spellings.
HEADER_NAMES = {
    "customer_id": ["客户ID"],
    "age": ["年龄"],
    "gender": ["性别"],
    "item": ["购买商品"],
    "category": ["商品类别"],
    "amount_usd": ["消费金额(美元)", "消费金额_美元"],
    "state": ["地区"],
    "season": ["季节"],
    "rating": ["评分"],
    "subscribed": ["是否订阅"],
    "shipping_type": ["配送方式"],
    "discount_applied": ["是否使用折扣"],
    "promo_code_used": ["是否使用优惠码"],
    "previous_purchases": ["历史购买次数"],
    "purchase_frequency": ["购买频率"],
    "size_label": ["尺码"],
    "color": ["颜色"],
    "payment_method": ["支付方式"],
}

INTEGER_COLUMNS = ["customer_id", "age", "amount_usd", "previous_purchases"]
DECIMAL_COLUMNS = ["rating"]
# Possessive repeats never step back, so a quoted field may be of any length.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*)(?=,|$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MAX_BROADCAST_HEADERS = 50_000


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def csv_fields(line: Column) -> Column:
    """The CSV fields of one line as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.when(quoted, F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
                      ).otherwise(f)
    return F.transform(raw, unquote)


def is_missing(field: Column) -> Column:
    """A field that spells a missing value once outer spaces are trimmed."""
    return F.trim(field).isin(*labels.NULL_TOKENS)


def headers(lines: DataFrame) -> DataFrame:
    """One row per upload: its header's field count and, per known column, its position.

    ``_pos`` holds the 1-based position of each purchase column in
    ``PURCHASE_ATTRIBUTES`` order (0 when the file lacks it).
    """
    head = lines.where(F.col("line_no") == 1).select(
        "upload_id", "uploaded_at",
        csv_fields(F.regexp_replace(strip_line_end(F.col("line")), "^\\ufeff", "")).alias("_h"))
    positions = []
    for name, _ in PURCHASE_ATTRIBUTES:
        spellings = HEADER_NAMES[name]
        pos = F.greatest(*[F.array_position("_h", s) for s in spellings]) if len(spellings) > 1 \
            else F.array_position("_h", spellings[0])
        positions.append(pos.cast("int"))
    return head.select("upload_id", "uploaded_at", F.size("_h").alias("_n_header"),
                       F.array(*positions).alias("_pos"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on), split into fields; empty lines are left out.

    The split happens here, below the join with the headers, so that it is
    evaluated once per line rather than once per column that reads it.
    """
    return (spread_small_input(lines.where(F.col("line_no") > 1))
            .select("upload_id", "line_no", "uploaded_at",
                    strip_line_end(F.col("line")).alias("_line"))
            .where(F.col("_line") != "")
            .select("upload_id", "line_no", "uploaded_at", csv_fields(F.col("_line")).alias("_f")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed fields and, if it fails, the reason.

    ``reason`` is 'field_count' when the line's field count differs from its
    header's, else 'bad_number' when a numeric field is neither missing nor a
    number of the right kind, else null.
    """
    return parse_known(lines, headers(lines).drop("uploaded_at"))


def parse_known(lines: DataFrame, head: DataFrame) -> DataFrame:
    """``parse_lines`` for lines whose upload has a row in ``head`` (see ``headers``); others are left out."""
    return parse_with_headers(join_small(data_lines(lines), head, "upload_id", "inner",
                                         MAX_BROADCAST_HEADERS))


def parse_with_headers(joined: DataFrame) -> DataFrame:
    """Type the fields of data lines that already carry their header's column positions.

    Each line's fields are first put in the canonical column order with one
    array transform, so every column below is a cheap element lookup.
    """
    fields = F.col("_f")
    ordered = joined.select(
        "upload_id", "line_no", F.size(fields).alias("_n"), "_n_header",
        F.transform("_pos", lambda p: F.when(p > 0, F.try_element_at(fields, p))).alias("_o"))
    ordered = ordered.select("upload_id", "line_no", "_n", "_n_header", *[
        F.when(~is_missing(F.col("_o")[i]), F.col("_o")[i]).alias(name)
        for i, (name, _) in enumerate(PURCHASE_ATTRIBUTES)])
    values, bad = {}, []
    for name, _ in PURCHASE_ATTRIBUTES:
        field = F.col(name)
        if name in INTEGER_COLUMNS or name in DECIMAL_COLUMNS:
            text = F.trim(field)
            kind = "bigint" if name in INTEGER_COLUMNS else "double"
            pattern = _INTEGER if name in INTEGER_COLUMNS else _DECIMAL
            number = F.when(text.rlike(pattern), text).try_cast(kind)
            values[name] = number
            bad.append(field.isNotNull() & number.isNull())
        else:
            values[name] = field
    any_bad = reduce(lambda a, b: a | b, bad)
    reason = (F.when(F.col("_n") != F.col("_n_header"), "field_count")
              .when(any_bad, "bad_number"))
    return ordered.select("upload_id", "line_no", reason.alias("reason"),
                          *[v.alias(n) for n, v in values.items()])


def ingest_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchase rows of the lines that parse, and the rejected lines with a reason."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("reason").isNull()).drop("reason")
    rejects = parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")
    return good, rejects


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Uploads that resend an earlier file with identical content, with the original.

    Uploads are grouped by file name, line count and two order-free content
    hashes; every candidate is then checked line by line against its original,
    so a hash collision can never pair two different files.
    """
    per_upload = lines.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"), F.first("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line_no", "line").cast("bigint")).alias("_h2"))
    groups = per_upload.groupBy("file_name", "n_lines", "_h1", "_h2").agg(
        F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("original_upload_id"),
        F.count(F.lit(1)).alias("_copies"))
    candidates = (per_upload.join(groups.where(F.col("_copies") > 1),
                                  ["file_name", "n_lines", "_h1", "_h2"])
                  .where(F.col("upload_id") != F.col("original_upload_id"))
                  .select("upload_id", "original_upload_id", "file_name", "n_lines"))
    copy_lines = lines.join(candidates.select("upload_id", "original_upload_id"), "upload_id")
    original_lines = lines.select(F.col("upload_id").alias("original_upload_id"), "line_no",
                                  F.col("line").alias("_orig"))
    same = (copy_lines.join(original_lines, ["original_upload_id", "line_no"])
            .where(F.col("line") == F.col("_orig"))
            .groupBy("upload_id").agg(F.count(F.lit(1)).alias("_same")))
    return (candidates.join(same, "upload_id")
            .where(F.col("_same") == F.col("n_lines"))
            .select("upload_id", "original_upload_id", "file_name"))
