"""Upload parsing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows, same_rows
from tillsight import schema
from tillsight.functions import labels
from tillsight.plans import streams
from tillsight.sources import tables, uploads

INTEGERS = set(uploads.INTEGER_COLUMNS)


def _number(text, kind):
    t = text.strip(" ")
    import re
    pattern = r"[+-]?[0-9]+" if kind == "int" else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    if not re.fullmatch(pattern, t):
        raise ValueError(text)
    value = int(t) if kind == "int" else float(t)
    if kind == "int" and not -2**63 <= value < 2**63:
        raise ValueError(text)
    return value


def brute_force(lines):
    """(upload, line) -> typed row or reject reason, by the rules of the ingest."""
    by_upload = {}
    for r in lines:
        by_upload.setdefault(r["upload_id"], {})[r["line_no"]] = r["line"]
    parsed, rejected = {}, {}
    for upload, numbered in by_upload.items():
        if 1 not in numbered:
            continue
        head = next(csv.reader([numbered[1].removesuffix("\r").removeprefix("\ufeff")]))
        where = {}
        for name, spellings in uploads.HEADER_NAMES.items():
            hits = [head.index(s) for s in spellings if s in head]
            where[name] = max(hits) if hits else None
        for no, line in numbered.items():
            line = line.removesuffix("\r")
            if no == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(head):
                rejected[(upload, no)] = "field_count"
                continue
            out, bad = [], False
            for name, _ in schema.PURCHASE_ATTRIBUTES:
                raw = fields[where[name]] if where[name] is not None else None
                if raw is None or raw.strip(" ") in labels.NULL_TOKENS:
                    out.append(None)
                elif name in INTEGERS or name == "rating":
                    try:
                        out.append(_number(raw, "int" if name in INTEGERS else "float"))
                    except ValueError:
                        bad = True
                else:
                    out.append(raw)
            if bad:
                rejected[(upload, no)] = "bad_number"
            else:
                parsed[(upload, no)] = tuple(out)
    return parsed, rejected


# Made-up uploads for the test: reordered columns, BOM, CR endings, quotes, NA spellings.
MADE_UP = [
    (1, "a.csv", 1, "\ufeff客户ID,年龄,评分,购买商品,备注\r"),
    (1, "a.csv", 2, "7, 30 ,4.5,\"T恤, 白\",\"say \"\"hi\"\"\"\r"),
    (1, "a.csv", 3, "NA,N/A,null,None,#N/A"),
    (1, "a.csv", 4, "8,3O,4.0,帽子,x"),
    (1, "a.csv", 5, "9,40,4.0,帽子"),
    (1, "a.csv", 6, ""),
    (1, "a.csv", 7, "10,41,.5, 帽子 ,"),
    (1, "a.csv", 8, "11,99999999999999999999,4.0,帽子,x"),
    (2, "b.csv", 1, "消费金额_美元,客户ID"),
    (2, "b.csv", 2, "+12,-3"),
    (2, "b.csv", 3, "1e3,4"),
]


def test_made_up_lines(spark):
    t = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(*r, t) for r in MADE_UP], schema.UPLOAD_LINES)
    good, rejects = uploads.ingest_uploads(df)
    got = {(r["upload_id"], r["line_no"]): r for r in good.collect()}
    assert got[(1, 2)]["customer_id"] == 7 and got[(1, 2)]["age"] == 30
    assert got[(1, 2)]["item"] == "T恤, 白" and got[(1, 2)]["rating"] == 4.5
    assert all(got[(1, 3)][c] is None for c in ("customer_id", "age", "rating", "item"))
    assert got[(1, 7)]["item"] == " 帽子 " and got[(1, 7)]["rating"] == 0.5
    assert got[(2, 2)]["amount_usd"] == 12 and got[(2, 2)]["customer_id"] == -3
    assert dict(((r[0], r[1]), r[2]) for r in rows(rejects)) == {
        (1, 4): "bad_number", (1, 5): "field_count", (1, 8): "bad_number", (2, 3): "bad_number"}
    expected_good, expected_bad = brute_force(df.collect())
    assert set(got) == set(expected_good)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, scale):
    lines = tables.upload_lines(spark, data_dir(scale))
    expected_good, expected_bad = brute_force(lines.collect())
    good, rejects = uploads.ingest_uploads(lines)
    names = [n for n, _ in schema.PURCHASE_ATTRIBUTES]
    got_good = {(r["upload_id"], r["line_no"]): tuple(r[n] for n in names) for r in good.collect()}
    got_bad = {(r["upload_id"], r["line_no"]): r["reason"] for r in rejects.collect()}
    assert got_bad == expected_bad
    assert got_good == expected_good


def test_upload_stream_takes_lines_and_headers_in_any_order(spark, scratch_dir):
    lines = tables.upload_lines(spark, data_dir("sf0.001"))
    newest = lines.agg(F.max("upload_id")).first()[0]
    middle = newest // 2
    # Newest uploads first, and for the older ones the data lines before the headers.
    arrivals = [lines.where(F.col("upload_id") > middle),
                lines.where((F.col("upload_id") <= middle) & (F.col("line_no") > 1)),
                lines.where((F.col("upload_id") <= middle) & (F.col("line_no") == 1))]
    for part in arrivals:
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/upload_lines.parquet")
        landed = streams.stream_upload_ingest(spark, scratch_dir, out=f"{scratch_dir}/out")
    good, rejects = uploads.ingest_uploads(lines)
    assert same_rows(landed.select(good.columns), good)
    assert same_rows(streams.stream_upload_rejects(spark, scratch_dir, out=f"{scratch_dir}/out"), rejects)


def test_a_very_long_quoted_field_is_one_field(spark):
    # Made-up line with commas and doubled quotes inside a field of a million characters.
    field = 'a,""b""' * 150_000
    got = spark.createDataFrame([(f'1,"{field}",2',)], "line string").select(uploads.csv_fields(F.col("line")).alias("f"))
    assert got.first()["f"] == ["1", field.replace('""', '"'), "2"]


def test_duplicate_uploads_brute_force(spark):
    lines = tables.upload_lines(spark, data_dir("odd")).collect()
    content = {}
    for r in lines:
        content.setdefault(r["upload_id"], [r["file_name"], r["uploaded_at"], {}])[2][r["line_no"]] = r["line"]
    first = {}
    for u, (name, at, body) in sorted(content.items(), key=lambda kv: (kv[1][1], kv[0])):
        first.setdefault((name, tuple(sorted(body.items()))), u)
    expected = {(u, first[(name, tuple(sorted(body.items())))], name)
                for u, (name, at, body) in content.items()
                if first[(name, tuple(sorted(body.items())))] != u}
    got = set(rows(uploads.duplicate_uploads(tables.upload_lines(spark, data_dir("odd")))))
    assert got == expected
