"""The conversation prefix tree against a plain one, and the radix tree below it against a dict."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm.conversation_trie import conversation_trie
from tillsight.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up turns: a shared start, copies, a conversation that ends inside another, nulls and repeated rows.
TURNS = [
    *[(c, i, "user", t) for c in range(1, 8) for i, t in enumerate(["hello", "how?", f"so {c % 3}"])],
    *[(c, i, "user", "hello") for c in (20, 21) for i in range(1)],
    (30, None, None, None), (30, 1, "user", "ähm"), (31, None, "", ""), (31, 4, "user", "ähm"),
    (40, 1, "user", "again"), (40, 1, "user", "again"),
    *[(50, i, "user", "long" * 500) for i in range(300)],
    (None, 1, "user", "nobody's"),
]


def plain_trie(turns, more=()):
    """Each node by its prefix, from plain dictionaries."""
    whole = {c: [] for c in more}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0] is None, r[0], r[1] is not None, r[1])):
        if c is not None:
            whole.setdefault(c, []).append((role or "", text or ""))
    members, ends, children, leaves, saved = (defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int),
                                              defaultdict(int))
    for c in sorted(whole):
        path = tuple(whole[c])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p],
                   sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


def found(nodes):
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in nodes.collect())


@pytest.mark.parametrize("tree_keys, listed_ids", [(16_384, 50_000), (2, 1), (1, 2)])
def test_nodes_equal_those_of_a_plain_tree(spark, tree_keys, listed_ids):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    silent = spark.createDataFrame([(60,), (61,), (1,), (None,)], "conv_id long")
    got = conversation_trie(turns.selectExpr("*", "1 as n_convs", "'x' as path"), silent, tree_keys, listed_ids)
    assert found(got) == plain_trie(TURNS, [60, 61, 1])


def test_no_conversation_gives_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.binary(max_size=5), st.integers(), max_size=400), st.binary(max_size=3))
def test_radix_tree_keeps_all_keys_in_order(keys, stem):
    keys |= {stem + bytes([b]): b for b in range(0, 256, 3)}  # enough children for every layout
    tree = RadixTree()
    for key, value in keys.items():
        tree.insert(key, value)
    ends = [n for n in tree.bottom_up() if n.value is not None]
    assert {n.key[:n.end]: n.value for n in ends} == keys
    leaves = [n.key for n in ends if n.children is None]
    assert leaves == sorted(leaves)
