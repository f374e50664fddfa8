"""The twelve-row purchase table used by the golden tests (values made up for the tests)."""

from __future__ import annotations

import datetime

from tillsight import schema

# customer_id, age, gender, item, category, amount, state, season, rating, subscribed,
# shipping, discount, promo, previous purchases, frequency
ROWS = [
    (1, 18, "男", "shirt", "clothing", 20, "CA", "spring", 3.0, "是", "标准快递", "是", "是", 1, "每周"),
    (2, 22, "女", "shirt", "clothing", 40, "NY", "summer", 4.0, "否", "快递", "否", "否", 2, "每两周"),
    (3, 30, "男", "shirt", "clothing", 60, "TX", "spring", None, "是", "两日达", "是", "是", 5, "双周"),
    (4, 30, "男", "jeans", "clothing", 80, "CA", "winter", 3.5, "否", "标准快递", "是", "是", 6, "每月"),
    (5, 35, "女", "jeans", "clothing", 100, "NY", "autumn", None, "否", "两日达", "否", "否", 10, "每季"),
    (6, 40, "男", "dress", "clothing", 50, "TX", "summer", 5.0, "否", "快递", "否", "否", 11, "每三个月"),
    (7, 45, "男", "socks", "clothing", 30, "CA", "winter", None, "是", "标准快递", "是", "是", 20, "每年"),
    (8, 50, "女", "boots", "footwear", 90, "NY", "winter", 2.5, "否", "快递", "否", "否", 30, "每周"),
    (9, 55, "男", "boots", "footwear", 70, "TX", "autumn", 4.5, "是", "两日达", "是", "是", 40, "每月"),
    (10, 60, "男", "sandals", "footwear", 45, "CA", "summer", 4.0, "否", "标准快递", "否", "否", 50, "每年"),
    (11, 65, "女", "hat", "accessories", 75, "NY", "spring", None, "否", "快递", "否", "否", 15, "每季"),
    (12, 70, "男", "hat", "accessories", 60, "TX", "spring", None, "否", "标准快递", "否", "否", 25, "每月"),
]


def purchases(spark, rows=ROWS):
    """The rows as a raw purchases table (purchase id = customer id, fixed times)."""
    t0 = datetime.datetime(2025, 3, 1, 12, 0, tzinfo=datetime.timezone.utc)
    full = [(r[0], *r, "M", "red", "cash", t0, t0 + datetime.timedelta(minutes=5)) for r in rows]
    return spark.createDataFrame(full, schema.PURCHASES)
