"""Token alignment against a plain walk over the tokens that the tokenizer libraries give."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.llm import alignment, word_coder
from tillsight.llm.queries import tokenizer_file

# Made-up texts with odd spacing, scripts, marks of both tokenizers and repeated rows.
TEXTS = [(1, "Hello, world!"), (2, None), (3, ""), (4, " "), (5, "two  spaces   and more  "), (6, "\n\nline\tone\r\n"),
         (7, "naïve café 東京 🙂 we'll see 123"), (8, "a ▁ mark"), (9, "<|endoftext|> <s> </s> <0x41>"), (1, "Hello, world!"),
         (10, "Hello, world! Hello, world!"), (None, "nobody's text"), (11, "word" * 3000), (12, "well said " * 5000)]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain(rows, files):
    """Per row: tokens of both sides, written groups, and links."""
    a = Tokenizer.from_buffer(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=files[1])
    bytes_a, bytes_b = (make(f).tokens for make, f in zip((alignment.byte_level_coder, alignment.piece_coder), files))
    out = []
    for key, text in rows:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not all(b"".join(t[i] for i in side) == f" {text}".encode() for t, side in zip((bytes_a, bytes_b), ids)):
            ids = ([], [])
        spans = [list(zip(np.cumsum([0, *map(len, toks)]), np.cumsum(list(map(len, toks))), side))
                 for side in ids for toks in [[(bytes_a if side is ids[0] else bytes_b)[i] for i in side]]]
        links, at = [], 0
        for start, end, i in spans[0]:
            while spans[1][at][1] <= start:
                at += 1
            for s, _, j in spans[1][at:at + end - start]:
                if s < end:
                    links.append((i, j))
        groups, begin = [], 0
        for cut in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if begin <= s < cut) for side in spans))
            begin = cut
        out.append((key, len(ids[0]), len(ids[1]), groups, links))
    return out


def test_groups_and_links_equal_those_of_a_plain_walk(spark, files):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 as id", "2 as n_a").coalesce(1)
    aligned = alignment.align_tokens(docs, *files)
    got = [tuple(r) for r in alignment.weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()]
    expected = plain(TEXTS, files)
    count = Counter(pair for *_, links in expected for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert sorted(got, key=str) == sorted(
        ((key, a, b, len(groups), len(links), ";".join(groups), sum(count[p] == best[p[0]] for p in links),
          sum(count[p] for p in links)) for key, a, b, groups, links in expected), key=str)


def test_links_are_weighed_alike_when_the_counts_are_too_many_to_broadcast(spark, files, monkeypatch):
    docs = spark.createDataFrame(TEXTS[:10], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, *files).checkpoint()
    small = alignment.weigh_links(aligned).orderBy("doc_id").collect()
    monkeypatch.setattr(alignment, "broadcast_if_small", lambda counts: None)
    assert alignment.weigh_links(aligned).orderBy("doc_id").collect() == small


def test_no_documents_give_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_tokens(docs, *files)).agg(F.count("*")).first()[0] == 0


def test_words_can_be_forgotten(files, monkeypatch):
    coder = alignment.byte_level_coder(files[0])
    texts = [" one two", " three four five"]
    before = coder.encode(texts)
    monkeypatch.setattr(word_coder, "REMEMBERED_CHARS", 1)
    assert all((x == y).all() for x, y in zip(before, coder.encode(texts)))
