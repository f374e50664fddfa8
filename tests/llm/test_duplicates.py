"""Near duplicates, repeated passages and nearest neighbours against plain versions of the same tasks."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import near_duplicates, neighbours, passages


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        base = words(rng, 100)
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for at in rng.sample(range(100), rng.randrange(0, 5)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += ["short text", "short text", "", "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    group = list(range(len(texts)))
    sets = [shingles(t) if t else set() for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(i for i, x in enumerate(group) if x == g) for g in group}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == {i: smallest[g] for i, g in enumerate(group)}
    assert {i for i, r in got.items() if r.keep} == set(smallest.values())
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(smallest.values())


def test_near_duplicates_of_repeated_and_null_ids_and_an_empty_table(spark):
    text = " ".join(words(random.Random(2), 30))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert [r.class_id for r in got] == [3, 3, 3] and sum(r.keep for r in got) == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_passages_inside_paragraphs_are_found_and_cut(spark):
    rng = random.Random(3)
    shared, phrase = words(rng, 60), words(rng, 12)
    texts = [" ".join(words(rng, 40) + (shared if i % 3 == 0 else phrase) + words(rng, 40)) + "\nEnd\n  é" for i in range(12)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(90, None, 1), (91, "", 1)],
                                 "doc_id long, text string, start int")
    found = passages.repeated_passages(docs)
    got = found.collect()
    assert sorted(r.doc_id for r in got) == [3, 6, 9] and {r.first_id for r in got} == {0}
    for r in got:
        piece = texts[r.doc_id][r.start:r.end].split()
        assert len(piece) == r.words >= 35 and " ".join(piece) in " ".join(shared)
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect()}
    assert len(cut) == 14 and cut[1] == texts[1]
    assert all(cut[r.doc_id] == texts[r.doc_id][:r.start] + texts[r.doc_id][r.end:] for r in got)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_hold_only_words_of_an_earlier_document(spark):
    rng = random.Random(5)
    phrases = [words(rng, 14) for _ in range(6)]
    texts = [" ".join(words(rng, 20) + p + words(rng, 20)) for p in phrases]
    texts.append(" ".join(w for p in phrases for w in p + words(rng, 3)))  # known phrases, new words between them
    lines = [" ".join(words(rng, n)) for n in (9, 1, 12, 2, 11)]
    texts += ["\n".join([" ".join(words(rng, 8)), *lines, " ".join(words(rng, 8))]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_id, r.words, texts[8][r.start:r.end]) for r in got] == [(8, 7, 35, "\n".join(lines))]


def test_nearest_neighbours_reach_the_recall_of_a_full_search(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((700, 16)) * rng.uniform(0.5, 2, (700, 1))
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(800, None, 1), (820, [0.0] * 16, 1), (840, [float("nan")] + [1.0] * 15, 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 700, 20)) and all(len(v) == 20 for v in got.values())
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-round(score[i], 9), i))[:20]
        hits += len(set(best) & {i for i, _ in found})
        assert np.allclose([s for _, s in found], [score[i] for i, _ in found])
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    few = neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2, 3}


def test_neighbour_graph_is_refined_until_it_settles(spark, monkeypatch):
    # A poor start, as on a table far larger than the blocks that are compared first.
    monkeypatch.setattr(neighbours, "PLANE_ROUNDS", 2)
    monkeypatch.setattr(neighbours, "PLANE_BLOCK", 6)
    x = np.random.default_rng(6).standard_normal((3000, 8))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float16)
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(x)], "node long, vector binary")
    score = x.astype(np.float32) @ x.astype(np.float32).T
    np.fill_diagonal(score, -np.inf)
    best = np.argsort(-score, axis=1)[:, :10]
    hits = sum(len(set(best[r.node]) & set(r.ids)) for r in neighbours.neighbour_graph(nodes).collect())
    assert hits >= 0.95 * best.size


def test_texts_that_differ_only_in_repetition_are_linked(spark):
    rng = random.Random(7)
    rows = []
    for i in range(150):
        base = words(rng, 60)
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(base + base[:30] * 20))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in got)


def test_one_document_of_each_class_stays_in_whatever_order_rows_are_read(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 40)) for _ in range(20)]
    rows = [(i, texts[i % 20], i) for i in range(60)] + [(0, texts[0], 100), (None, texts[1], 101), (200, None, 102), (200, None, 103)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").orderBy(F.rand())
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == [*range(20), 200, 200]
    assert len({r.text for r in kept}) == 21  # texts without words are never dropped
