"""Data values the analysis relies on, spelled as the shop's systems store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes and no as stored in the flag columns (subscribed, discount_applied, promo_code_used).
YES = "是"
NO = "否"

# Purchase frequency labels and their length in days.
FREQUENCY_DAYS = {
    "每周": 7,
    "每两周": 14,
    "双周": 14,
    "每月": 30,
    "每季": 90,
    "每三个月": 90,
    "每年": 365,
}

# Customer tiers: new, returning, loyal.
TIER_NEW = "新客户"
TIER_RETURNING = "回头客"
TIER_LOYAL = "忠实客户"
TIERS = [TIER_NEW, TIER_RETURNING, TIER_LOYAL]
REPEAT_TIERS = [TIER_RETURNING, TIER_LOYAL]

# Age quartile bands from youngest to oldest: young, adult, middle-aged, senior.
AGE_BANDS = ["青年", "成年", "中年", "老年"]

# Seasons as stored, with the English names used for the matrix columns.
SEASONS = {"春季": "spring", "夏季": "summer", "秋季": "autumn", "冬季": "winter"}

# The two shipping methods the spend report compares: standard and express.
STANDARD_AND_EXPRESS = ("标准快递", "快递")

# Source spellings that mean a missing value in uploaded files.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN", "#N/A", "None"]


def frequency_days(col: Column) -> Column:
    """Days between purchases for a frequency label; null for anything unlisted."""
    pairs = []
    for label, days in FREQUENCY_DAYS.items():
        pairs += [F.lit(label), F.lit(days).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), col)


def feature_tier(previous: Column) -> Column:
    """The feature tier rule: 1 is new, otherwise up to 10 returning, otherwise loyal.

    Null, like any value the first two tests reject, lands in the last branch.
    """
    return (F.when(previous == 1, TIER_NEW)
            .when(previous <= 10, TIER_RETURNING)
            .otherwise(TIER_LOYAL))


def report_tier(previous: Column) -> Column:
    """The report tier rule: 1 new, 2 to 10 returning, anything else loyal."""
    return (F.when(previous == 1, TIER_NEW)
            .when(previous.between(2, 10), TIER_RETURNING)
            .otherwise(TIER_LOYAL))
