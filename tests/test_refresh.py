"""The nightly set of reports counts corrections, and changes over as a whole or not at all."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir, duck, same_rows
from tillsight.operators import reports
from tillsight.plans import refresh


def corrected_purchases(scale: str) -> dict[int, dict]:
    """The purchases after a plain replay of all changes in order."""
    def records(query: str) -> list[dict]:
        found = duck(scale).execute(query)
        names = [d[0] for d in found.description]
        return [dict(zip(names, r)) for r in found.fetchall()]

    state = {r["purchase_id"]: r for r in records("FROM purchases")}
    for change in records("FROM purchase_amendments ORDER BY changed_at, change_id"):
        if change["op"] == "delete":
            state.pop(change["purchase_id"], None)
        else:
            state[change["purchase_id"]] = change
    return state


def test_refresh_counts_corrections_and_is_replaced_as_a_whole(spark, scratch_dir, monkeypatch):
    folder, home = data_dir("sf0.001"), f"{scratch_dir}/reports"
    with pytest.raises(LookupError):
        refresh.refreshed_table(spark, "transactions", home)
    first = {r.table_name: r.n_rows for r in refresh.nightly_refresh(spark, folder, home).collect()}
    assert len(first) == 13
    state = corrected_purchases("sf0.001")
    tx = refresh.refreshed_table(spark, "transactions", home)
    assert first["transactions"] == len(state) and {r.purchase_id for r in tx.select("purchase_id").collect()} == set(state)
    by_gender = Counter()
    for r in state.values():
        by_gender[r["gender"]] += r["amount_usd"] or 0
    got = refresh.refreshed_table(spark, "revenue_by_gender", home)
    assert {r["gender"]: r["total_revenue"] for r in got.collect()} == dict(by_gender)
    for name, build in reports.BUSINESS_QUERIES.items():
        stored = refresh.refreshed_table(spark, name, home)
        assert stored.count() == first[name] and same_rows(stored, build(tx))

    def fail(tx):
        raise RuntimeError("made up for the test")

    monkeypatch.setitem(reports.BUSINESS_QUERIES, "top_rated_items", fail)
    with pytest.raises(RuntimeError):
        refresh.nightly_refresh(spark, folder, home)
    assert refresh.refreshed_table(spark, "revenue_by_gender", home).inputFiles() == got.inputFiles()
    monkeypatch.undo()
    again = {r.table_name: r.n_rows for r in refresh.nightly_refresh(spark, folder, home).collect()}
    later = refresh.refreshed_table(spark, "revenue_by_gender", home)
    assert again == first and later.inputFiles() != got.inputFiles() and same_rows(later, got)
