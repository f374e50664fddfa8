"""Forecasts, scores, recommendations, the change trail and per-file preparation against plain Python versions."""

from __future__ import annotations

import datetime
import math
import statistics
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.conftest import data_dir, duck
from tests.test_quantiles import brute
from tillsight.functions import labels
from tillsight.operators import audit, customers, forecast, trends
from tillsight.plans import jobs
from tillsight.schema import PURCHASE_ATTRIBUTES
from tillsight.session import work_path
from tillsight.sources import tables

SCALES = ["sf0.001", "odd"]
DAY = datetime.timedelta(days=1)


@cache
def records(scale: str, table: str) -> list[dict]:
    """All rows of a sample table as dictionaries."""
    found = duck(scale).execute(f"SELECT * FROM {table}")
    names = [d[0] for d in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def distinct_purchases(scale: str) -> list[dict]:
    return list({r["purchase_id"]: r for r in records(scale, "purchases")}.values())


def tier(previous) -> str:
    return "新客户" if previous == 1 else "回头客" if previous is not None and previous <= 10 else "忠实客户"


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations(spark, scale):
    catalog = {r["item"]: r["active"] for r in records(scale, "item_catalog")}
    bought = defaultdict(set)
    for r in records(scale, "purchases"):
        if r["customer_id"] is not None and r["item"] is not None and r["item"].strip(" ") in catalog:
            bought[r["customer_id"]].add(r["item"].strip(" "))
    buyers = defaultdict(set)
    for customer, items in bought.items():
        for item in items:
            buyers[item].add(customer)
    alike = {(i, j): len(buyers[i] & buyers[j]) / math.sqrt(len(buyers[i]) * len(buyers[j])) for i in buyers for j in buyers}
    expected = {}
    for customer, items in bought.items():
        scores = sorted((-round(sum(alike.get((i, j), 0) for i in sorted(items)), 6), j) for j in catalog
                        if catalog[j] and j not in items)
        expected |= {(customer, rank): (item, -score) for rank, (score, item) in enumerate(scores[:3], 1) if score < 0}
    got = {(r["customer_id"], r["item_rank"]): (r["item"], r["score"]) for r in
           jobs.item_recommendations(spark, data_dir(scale)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1], abs=2e-6) for k in got)


@pytest.mark.parametrize("scale", SCALES)
def test_customer_scores(spark, scale):
    people = defaultdict(list)
    for r in distinct_purchases(scale):
        if r["customer_id"] is not None:
            people[r["customer_id"]].append(r)
    values = {c: (max(r["purchased_at"] for r in rs), len(rs), sum(r["amount_usd"] or 0 for r in rs)) for c, rs in people.items()}
    ranked = [sorted(v[i] for v in values.values()) for i in range(3)]
    expected = {c: tuple(1 + 5 * sum(x < v[i] for x in ranked[i]) // len(values) for i in range(3)) for c, v in values.items()}
    rows = jobs.customer_rfm_scores(spark, data_dir(scale)).collect()
    assert {r["customer_id"]: (r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in rows} == expected
    assert {r["customer_id"]: (r["n_purchases"], r["total_spend"]) for r in rows} == {c: v[1:] for c, v in values.items()}


def test_scores_of_few_customers(spark):
    none = tables.purchases(spark, data_dir("sf0.001")).where("false")
    assert customers.rfm_scores(none).count() == 0
    one = tables.purchases(spark, data_dir("sf0.001")).where("customer_id = 7")
    assert [tuple(r)[-3:] for r in customers.rfm_scores(one).collect()] == [(1, 1, 1)]


def as_text(name: str, value) -> str | None:
    if value is None:
        return None
    if name == "purchased_at":
        return value.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return "NaN" if value != value else str(value)


@pytest.mark.parametrize("hot_rows", [500_000, 1])
@pytest.mark.parametrize("scale", SCALES)
def test_change_trail(spark, scale, hot_rows):
    fields = [n for n, _ in PURCHASE_ATTRIBUTES] + ["purchased_at"]
    state = {r["purchase_id"]: [as_text(f, r[f]) for f in fields] for r in records(scale, "purchases")}
    expected = set()
    for r in sorted({r["change_id"]: r for r in records(scale, "purchase_amendments")}.values(),
                    key=lambda r: (r["changed_at"], r["change_id"])):
        after = [None] * len(fields) if r["op"] == "delete" else [as_text(f, r[f]) for f in fields]
        before = state.get(r["purchase_id"], [None] * len(fields))
        expected |= {(r["change_id"], f, r["purchase_id"], r["op"], a, b) for f, a, b in zip(fields, before, after) if a != b}
        state[r["purchase_id"]] = after
    folder = data_dir(scale)
    trail = audit.change_trail(tables.purchases(spark, folder), tables.purchase_amendments(spark, folder), hot_rows).drop("changed_at")
    got = [tuple(r) for r in trail.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_change_trail_is_the_same_after_a_second_run(spark):
    first = sorted(map(str, jobs.amendment_audit_trail(spark, data_dir("sf0.001")).collect()))
    assert sorted(map(str, jobs.amendment_audit_trail(spark, data_dir("sf0.001")).collect())) == first


def test_values_as_text(spark):
    df = spark.createDataFrame([(4.0,), (-0.0,), (1e-5,), (12345678.5,), (math.nan,)], "rating double")
    assert [r[0] for r in df.select(audit.as_text(df["rating"], "rating")).collect()] == ["4.0", "0.0", "0.00001", "12345678.5", "NaN"]


@pytest.mark.parametrize("scale", SCALES)
def test_uploads_are_prepared_one_by_one(spark, scale):
    folder = data_dir(scale)
    resent = {r["upload_id"] for r in jobs.duplicate_uploads(spark, folder).collect()}
    files = defaultdict(list)
    for r in jobs.ingest_csv_uploads(spark, folder).collect():
        if r["upload_id"] not in resent:
            files[r["upload_id"]].append(r)
    expected, left_out = {}, set()
    for upload, rows in files.items():
        ages = [r["age"] for r in rows if r["age"] is not None]
        edges = [brute(ages, p) for p in (0, .25, .5, .75, 1)] if ages else None
        if edges and len(set(edges)) < 5:
            left_out.add(upload)
            continue
        ratings = defaultdict(list)
        for r in rows:
            if r["rating"] is not None:
                ratings[r["category"]].append(r["rating"])
        for r in rows:
            median = statistics.median(ratings[r["category"]]) if r["category"] is not None and ratings[r["category"]] else None
            band = None if r["age"] is None else labels.AGE_BANDS[sum(r["age"] > e for e in edges[1:4])]
            expected[upload, r["line_no"]] = (r["rating"] if r["rating"] is not None else median, band,
                                              tier(r["previous_purchases"]), labels.FREQUENCY_DAYS.get(r["purchase_frequency"]))
    got = jobs.prepare_uploads_job(spark, folder)
    assert got.columns[:2] == ["upload_id", "line_no"] and "promo_code_used" not in got.columns and len(got.columns) == 22
    assert {(r["upload_id"], r["line_no"]): (r["rating"], r["age_group"], r["customer_tier"], r["purchase_frequency_days"])
            for r in got.collect()} == expected
    assert {r["upload_id"] for r in spark.read.parquet(work_path(spark, "prepare_uploads", "left_out")).collect()} == left_out


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_covers_eight_weeks_of_every_pair(spark, scale):
    count, now = Counter(), None
    monday = lambda t: (t.astimezone(datetime.timezone.utc) - t.astimezone(datetime.timezone.utc).weekday() * DAY).date()
    for r in distinct_purchases(scale):
        if r["item"] is not None and r["state"] is not None:
            count[r["item"].strip(" "), r["state"], monday(r["purchased_at"])] += 1
    now = max(week for *_, week in count)
    rows = jobs.demand_forecast(spark, data_dir(scale)).collect()
    weeks = [now + i * 7 * DAY for i in range(-4, 4)]
    assert {(r["item"], r["state"], r["week_start"]): r["actual_purchases"] for r in rows} == {
        (*pair, week): count[(*pair, week)] if week < now else None for pair in {k[:2] for k in count} for week in weeks}
    assert len(rows) == 8 * len({k[:2] for k in count})
    assert all(0 <= r["expected_purchases"] < math.inf for r in rows)


def test_forecast_beats_the_repeated_count_and_sees_no_later_purchase(spark):
    purchases = tables.purchases(spark, data_dir("sf0.01"))
    found = forecast.demand_forecast(purchases)
    errors = forecast.forecast_errors(found).first()
    assert errors["forecast_error"] < 0.7 * errors["repeated_error"]
    now = found.where("actual_purchases is null").selectExpr("min(week_start)").first()[0]
    # The current week without all purchases but one has the same expectations for all pairs known before.
    last = purchases.where("item is not null and state is not null").selectExpr("max_by(purchase_id, purchased_at)").first()[0]
    fewer = forecast.demand_forecast(purchases.where((purchases["purchased_at"] < now) | (purchases["purchase_id"] == last)))
    key = lambda df: {tuple(r)[:3]: round(r["expected_purchases"], 9) for r in df.collect()}
    more, less = key(found), key(fewer)
    assert all(more[k] == v for k, v in less.items())


@pytest.mark.parametrize("hot_rows", [500_000, 3])
def test_time_to_the_next_purchase(spark, hot_rows):
    rows = defaultdict(list)
    for r in distinct_purchases("odd"):
        if r["customer_id"] is not None:
            rows[r["customer_id"]].append(r)
    now = max(r["purchased_at"] for rs in rows.values() for r in rs)
    waits = defaultdict(list)
    for rs in rows.values():
        rs.sort(key=lambda r: (r["purchased_at"], r["purchase_id"]))
        for r, after in zip(rs, [*rs[1:], None]):
            waits[tier(r["previous_purchases"])].append((((after["purchased_at"] if after else now) - r["purchased_at"]) // DAY, after is not None))
    expected = {}
    for name, all_waits in waits.items():
        share = 1.0
        for days in sorted({d for d, returned in all_waits if returned}):
            at_risk, back = sum(d >= days for d, _ in all_waits), sum(w == (days, True) for w in all_waits)
            share *= 1 - back / at_risk
            expected[name, days] = (at_risk, back, pytest.approx(share, abs=1e-9))
    got = trends.repurchase_survival(tables.purchases(spark, data_dir("odd")), hot_rows).collect()
    assert {(r["customer_tier"], r["wait_days"]): tuple(r)[2:] for r in got} == expected


def test_a_planted_subscription_effect_is_found(spark):
    # Made-up shop: older customers spend 50 more and subscribe more often; the subscription itself adds 5.
    t0, rows = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc), []
    for c in range(4000):
        old = c % 2
        subscribed = (c // 2) % 10 < (8 if old else 2)
        for visit in range(2):
            rows.append((2 * c + visit, c, 20 + 40 * old + c % 7, "男", 50 + 50 * old + 5 * subscribed + c % 3, "CA", 4.0 if visit else None,
                         "是" if subscribed else "否", 5, t0 + visit * 10 * DAY, t0 + visit * 10 * DAY))
    df = spark.createDataFrame(rows, "purchase_id long, customer_id long, age long, gender string, amount_usd long, state string, "
                                     "rating double, subscribed string, previous_purchases long, purchased_at timestamp, received_at timestamp")
    found = {r["measure"]: r for r in customers.subscription_effect(df).collect()}
    spend = found["amount_usd"]
    assert spend["low"] < 5 < spend["high"] and spend["high"] - spend["low"] < 1
    assert (spend["n_subscribers"], spend["n_others"], spend["n_unmatched"]) == (2000, 2000, 0)
    assert found["gap_days"]["subscriber_mean"] == 10 and found["rating"]["difference"] == 0
    nobody = {r["measure"]: r for r in customers.subscription_effect(df.where("subscribed = '是'")).collect()}
    assert nobody["amount_usd"]["n_unmatched"] == 2000 and nobody["amount_usd"]["low"] is None and len(nobody) == 3


def follows(timeline: list[tuple], wanted: tuple) -> bool:
    """Whether the items were bought in this order, each strictly later."""
    last = None
    for item in wanted:
        last = min((at for at, i in timeline if i == item and (last is None or at > last)), default=None)
        if last is None:
            return False
    return True
