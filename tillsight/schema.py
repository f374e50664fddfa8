"""Declared schemas of the raw tables and the prepared transaction table."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _TS, _I = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType()

# The purchase attributes shared by every raw source, in table order.
PURCHASE_ATTRIBUTES = [
    ("customer_id", _L), ("age", _L), ("gender", _S), ("item", _S), ("category", _S),
    ("amount_usd", _L), ("state", _S), ("season", _S), ("rating", _D), ("subscribed", _S),
    ("shipping_type", _S), ("discount_applied", _S), ("promo_code_used", _S),
    ("previous_purchases", _L), ("purchase_frequency", _S), ("size_label", _S),
    ("color", _S), ("payment_method", _S),
]

PURCHASES = T.StructType(
    [T.StructField("purchase_id", _L)]
    + [T.StructField(n, t) for n, t in PURCHASE_ATTRIBUTES]
    + [T.StructField("purchased_at", _TS), T.StructField("received_at", _TS)])

PURCHASE_AMENDMENTS = T.StructType(
    [T.StructField("change_id", _L), T.StructField("purchase_id", _L),
     T.StructField("op", _S), T.StructField("changed_at", _TS)]
    + [T.StructField(n, t) for n, t in PURCHASE_ATTRIBUTES]
    + [T.StructField("purchased_at", _TS)])

UPLOAD_LINES = T.StructType([
    T.StructField("upload_id", _L), T.StructField("file_name", _S),
    T.StructField("line_no", _I), T.StructField("line", _S),
    T.StructField("uploaded_at", _TS)])

SAVED_VIEWS = T.StructType([
    T.StructField("view_id", _L), T.StructField("owner", _S), T.StructField("title", _S),
    T.StructField("genders", T.ArrayType(_S)), T.StructField("categories", T.ArrayType(_S)),
    T.StructField("seasons", T.ArrayType(_S)), T.StructField("tiers", T.ArrayType(_S)),
    T.StructField("saved_at", _TS)])

ITEM_CATALOG = T.StructType([
    T.StructField("item", _S), T.StructField("category", _S),
    T.StructField("list_price_usd", _L), T.StructField("active", T.BooleanType())])

# Columns the cleaning adds to the raw purchase columns.
DERIVED_COLUMNS = ["age_group", "purchase_frequency_days", "customer_tier"]

# Columns of the serving table that the change feed maintains.
SERVING_COLUMNS = (["purchase_id"] + [n for n, _ in PURCHASE_ATTRIBUTES]
                   + ["purchased_at", "updated_at"])


def transaction_columns(time_column: str = "received_at") -> list[str]:
    """Column order of the prepared table: raw columns less the promo flag, plus features."""
    raw = ["purchase_id"] + [n for n, _ in PURCHASE_ATTRIBUTES if n != "promo_code_used"]
    return raw + ["purchased_at", time_column] + DERIVED_COLUMNS
