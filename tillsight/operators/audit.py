"""The history of single purchases, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.small import rows_with_keys
from tillsight.operators.history import IMAGE, dedupe_purchases
from tillsight.operators.trends import HOT_ROWS, previous_in_key


def change_trail(purchases: DataFrame, amendments: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """What each change did to its purchase: one row per change and field whose value it altered.

    Changes apply in order of changed_at, then change_id, to the purchase as received, if it was. A delete
    empties all fields, as they are before a purchase exists. Values are text: whole numbers in
    plain digits, ratings with at least one decimal, times in UTC to the microsecond.

    A change that was sent twice follows itself and alters nothing, so no copies need removing. Only
    the first change of a purchase meets the received purchases. A purchase
    with more than ``hot_rows`` changes is compared in stretches of time.
    """
    image = F.struct(*IMAGE)
    changes = amendments.select("purchase_id", "change_id", "op", "changed_at", F.struct(
        F.when(F.col("op") != "delete", image).alias("image")).alias("after"))
    steps = previous_in_key(changes, "purchase_id", "changed_at", "change_id", "before", hot_rows,
                            sizes_from=amendments, value="after").checkpoint()
    first = steps.where("before is null").drop("before")
    received = dedupe_purchases(rows_with_keys(purchases, first.select("purchase_id").distinct(), "purchase_id"))
    first = first.join(received.select("purchase_id", F.struct(image.alias("image")).alias("before")), "purchase_id", "left")
    both = steps.where("before is not null").unionByName(first)
    fields = F.array(*[F.struct(F.lit(c).alias("field_name"), as_text(F.col("before.image")[c], c).alias("old_value"),
                                as_text(F.col("after.image")[c], c).alias("new_value")) for c in IMAGE])
    altered = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (both.select("change_id", "purchase_id", "op", "changed_at", F.inline(altered))
            .select("change_id", "field_name", "purchase_id", "op", "changed_at", "old_value", "new_value"))


def as_text(value: Column, field: str) -> Column:
    """A purchase field as text; two values have the same text exactly when they are equal."""
    if field == "purchased_at":
        clock = F.to_utc_timestamp(value, F.current_timezone())
        return F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if field == "rating":
        text = (value + F.lit(0.0)).cast("string")  # adding zero leaves one kind of zero
        plain = F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return value.cast("string")
