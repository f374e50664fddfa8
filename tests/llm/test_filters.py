"""Quality, toxicity, boilerplate, URL rules and benchmark leaks. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tillsight.llm import benchmark_leaks, quality, site_lines, toxicity, url_rules

WORDS = "the river runs past old mills and quiet fields where people work until evening comes slowly down".split()


def prose(rng, n=60):
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def test_quality_tells_junk_from_prose_without_labels(spark):
    rng = random.Random(1)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: " ".join(["buy"] * 50)]
    rows = [(i, junk[i % 3](prose(rng)) if i % 7 == 0 else prose(rng), "x") for i in range(400)]
    rows += [(None, None, None), (1000, "", "x"), (1000, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    kept = {}
    for r in quality.score_quality(docs).collect():
        kept.setdefault(r.doc_id, []).append(r.keep)
    assert len(kept[1000]) == 2 and all(kept[1000]) and kept[None] == [True]
    right = sum(kept[i] == [i % 7 != 0] for i in range(400))
    assert right >= 390
    assert quality.drop_bad_texts(docs).columns == docs.columns
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_quality_of_texts_without_words_is_certain(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng) if i % 3 else "### " * 30) for i in range(90)] + [(100, "\n\n\t"), (101, " \r\n"), (102, None)]
    got = {r.doc_id: r.quality for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in (100, 101, 102)] == [1, 1, 1] and got[0] < 1


def test_a_text_with_many_copies_does_not_swell_the_training_sample(spark, monkeypatch):
    rng = random.Random(5)
    copied = prose(rng)
    docs = spark.createDataFrame([(i, copied if i % 3 == 0 else prose(rng)) for i in range(3000)], "doc_id long, text string")
    drawn = []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda text, feature, share, label: drawn.append(len(label)) or fit(
        text, feature, share, label, steps=1))
    quality.learn_quality(docs, training_texts=300)
    assert 200 < drawn[0] < 400


def test_toxicity_learns_insults_and_their_variants(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, toxic = prose(rng), int(i % 5 == 0)
        rows.append((i, text + (" you " + rng.choice(["blockhead", "nitwit"]) if toxic else ""), toxic, i))
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int, word int"))
    texts = ["what a nitwit he is", "n i t w i t", "the nitxwit again", "quiet fields and mills", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [got[i].predicted for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    none = spark.createDataFrame([(0, "a text", None)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(none)).first().predicted == 0


def test_boilerplate_matches_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), "\n".join(rng.choice(["Menu", "Home ", "", f"line {rng.randrange(90)}"])
                                                     for _ in range(6)), i) for i in range(200)]
    rows += [(900, "a", None, 0), (901, "a", "", 0), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lines int")
    got = site_lines.drop_boilerplate(docs, max_share=0.3, min_pages=5)
    assert got.columns == docs.columns

    def clean(row):
        if row[2] is None:
            return None
        pages = [r for r in rows if r[1] == row[1]]
        share = lambda line: sum(line.strip() in [x.strip() for x in (r[2] or "").split("\n")] for r in pages)
        return "\n".join(x for x in row[2].split("\n")
                         if not x.strip() or share(x) < 5 or share(x) <= 0.3 * len(pages))

    key = lambda r: (r[0], str(r[2]))
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(((r[0], r[1], clean(r), r[3]) for r in rows), key=key)


def test_a_text_that_fills_a_third_of_a_source_survives_once(spark, scratch_dir):
    rng = random.Random(6)
    much = "\n".join(prose(rng, 20) for _ in range(4))
    rows = [(i, "a", much if i % 3 == 0 else "Menu\n" + prose(rng)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        docs.write.parquet(f"{scratch_dir}/{number}")
        docs = stage(spark, spark.read.parquet(f"{scratch_dir}/{number}"), scratch_dir)
    got = {r.doc_id: r.text for r in docs.collect()}
    assert got == {0: much} | {i: t.removeprefix("Menu\n") for i, _, t in rows if i % 3}


def test_url_rules_match_a_check_of_every_rule(spark):
    rng = random.Random(4)
    hosts = ["net", "example.net", "a.example.net", "badexample.net", "b.a.example.net", "org", ""]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/y"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:5] for p in ["/", "/en/"] if rng.random() < .7]
    urls = [f"{rng.choice(['http://', 'https://', ''])}{rng.choice(hosts).upper() if rng.random() < .2 else rng.choice(hosts)}"
            f"{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#x'])}" for _ in range(300)] + [None, "", "no scheme"]
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))

    def judge(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(p), h + p, v) for h, p, v in rules
                if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    plain = lambda rows: sorted(map(str, rows))
    assert plain(tuple(r) for r in got.collect()) == plain((i // 2, *judge(u)) for i, u in enumerate(urls))
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def edit_distance(pattern, text):
    """Least edits between the pattern and any part of the text, by the whole table."""
    row = np.zeros(len(text) + 1, int)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = np.array(new)
    return row.min()


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ("".join(rng.choice("ab c") for _ in range(rng.randrange(1, n))) for n in (9, 30))
        assert benchmark_leaks.best_match(a, b)[0] == edit_distance(a, b)


@pytest.mark.parametrize("edits,found", [(0, True), (3, True), (40, False)])
def test_leaks_with_edits_are_found(spark, edits, found):
    rng = random.Random(edits)
    item = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(15))
    quote = list(item)
    for at in rng.sample(range(len(item)), edits):
        quote[at] = "z"
    text = "Before it, " + "".join(quote).upper() + "! And after."
    docs = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, "nothing here", 7), (3, None, 7), (None, "", 7)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(5, item), (6, None), (7, "the"), (None, "")], "item_id long, text string")
    got = benchmark_leaks.find_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in got] == ([(1, 5, edits)] * 2 if found else [])
    assert all(text[r.start:r.end] == "".join(quote).upper() for r in got)
    assert benchmark_leaks.drop_leaks(docs, bench).count() == (3 if found else 5)
    assert benchmark_leaks.drop_leaks(docs, bench.limit(0)).count() == 5
