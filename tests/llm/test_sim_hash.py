"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tillsight.llm import sim_hash

WORDS = "amber basil cedar delta ember fjord grove haven inlet jetty knoll lagoon mesa north oasis prairie".split()


def plain_fingerprint(text: str) -> int:
    data = text.encode().lower().split()
    runs = [b" ".join(data[i:i + 3]) for i in range(max(1, len(data) - 2))] if data else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple], max_bits: int = 3) -> list[tuple]:
    prints = [plain_fingerprint(text or "") for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)), key=str)


def texts() -> list[tuple]:
    """Made-up texts: families that differ in a few words, copies, blanks, a very long one and odd characters."""
    rng = np.random.default_rng(5)
    rows = []
    for family in range(12):
        base = list(rng.choice(WORDS, 120))
        for copy in range(8):
            other = list(base)
            for at in rng.integers(0, 120, copy // 2):
                other[at] = str(rng.choice(WORDS))
            rows.append((family * 100 + copy, " ".join(other)))
    return rows + [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "two words"), (5004, "TWO\u000bwords"), (5005, "ÄÖ ÄÖ x y z"),
                   (5006, " ".join(rng.choice(WORDS, 60_000))), (0, rows[0][1]), (0, rows[0][1]), (None, rows[9][1])]


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_groups_equal_those_of_all_pairs(spark, bucket_rows):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as fingerprint")
    got = sim_hash.near_duplicates_by_bits(docs, bucket_rows=bucket_rows)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_groups(rows)


def test_no_documents_give_no_rows(spark):
    assert sim_hash.near_duplicates_by_bits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("total", [1_000, 10 ** 8, 10 ** 11])
def test_any_pair_within_the_limit_agrees_under_a_mask(total):
    both = np.full((64, 64), total / 4)
    np.fill_diagonal(both, total / 2)
    masks = sim_hash.choose_masks(both, total)
    rng = np.random.default_rng(1)
    for _ in range(2_000):
        change = sum(1 << int(b) for b in set(rng.integers(0, 64, 3)))
        assert any(m & change == 0 for m in masks)
        finer = sim_hash.finer_masks(next(m for m in masks if m & change == 0))
        assert any(m & change == 0 for m in finer)


def test_more_fingerprints_are_compared_on_more_bits_at_once():
    def bits(total):
        both = np.full((64, 64), total / 4)
        np.fill_diagonal(both, total / 2)
        return min((m % 2 ** 64).bit_count() for m in sim_hash.choose_masks(both, total))
    assert bits(10 ** 4) < bits(10 ** 10)


def test_a_text_in_parts_has_the_same_shingles(monkeypatch):
    text = " ".join(WORDS * 20).encode()
    whole = [s for part in sim_hash.shingles(text) for s in part]
    monkeypatch.setattr(sim_hash, "PART_BYTES", 40)
    assert [s for part in sim_hash.shingles(text) for s in part] == whole
