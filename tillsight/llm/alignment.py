"""How the tokens of two tokenizers cover the same text.

Both tokenizers cut the bytes of a text without gaps, so each token is a byte
range. An as-of join, keyed by document, finds for the start of every token the
token of the other side that covers it; both directions together give every
pair of overlapping tokens. Where tokens of both sides end at the same byte, the
text is cut into groups: the smallest runs of tokens that stand for each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.functions.small import broadcast_if_small
from tillsight.llm.skew import join_keys
from tillsight.llm.word_coder import WordCoder
from tillsight.llm.words import text_slices

#: Bytes of text whose tokens are in memory at once; each takes about 100 times as much.
SLICE_BYTES = 1 << 18

#: How byte-level vocabularies split text into words before merging.
BYTE_LEVEL_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
# The same for the simple characters of most texts, of which Python's faster expressions have the same view.
_SIMPLE_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
_NOT_SIMPLE = re.compile("[\x1c-\x1f²³¹¼½¾\u0100-\U0010ffff]").search
#: No piece of a merged vocabulary has a space after another character, so words can be encoded one by one.
SPACED_WORD = re.compile(r" *[^ ]+| +").findall


def byte_level_words(text: str) -> list[str]:
    """The words of a text, which are merged one by one."""
    return BYTE_LEVEL_WORD(text) if _NOT_SIMPLE(text) else _SIMPLE_WORD(text)


def byte_level_coder(vocabulary: bytes) -> WordCoder:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    # Printable characters stand for their own byte, all other bytes for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return WordCoder(byte_level_words, lambda words: [
        e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], tokens, lossless=True)


def piece_coder(model: bytes) -> WordCoder:
    """A SentencePiece model of merged pairs that puts a space before every text."""
    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    space = [pieces.piece_to_id("▁")]

    def encode(words: list[str]) -> list[list[int]]:
        # The model adds the first space of a word itself, but not to an empty one.
        return [ids if len(word) > 1 else space for word, ids in
                zip(words, pieces.encode([w[1:] for w in words], num_threads=1))]

    return WordCoder(SPACED_WORD, encode, tokens)


def overlaps(doc_a: np.ndarray, end_a: np.ndarray, doc_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index in a, index in b) of tokens of the same document whose byte ranges overlap.

    Tokens are in order and ends count on through all documents. Each side covers the same bytes.
    """
    a, b = (pd.DataFrame({"doc": doc, "start": np.append(0, end[:-1]), side: np.arange(len(end))})
            for side, doc, end in (("a", doc_a, end_a), ("b", doc_b, end_b)))
    covering_b = pd.merge_asof(a, b, on="start", by="doc")
    covering_a = pd.merge_asof(b, a, on="start", by="doc")
    # Tokens that start together have been found from a already.
    apart = covering_a["start"].to_numpy() != a["start"].to_numpy()[covering_a["a"].to_numpy()]
    return (np.append(covering_b["a"].to_numpy(), covering_a["a"].to_numpy()[apart]),
            np.append(covering_b["b"].to_numpy(), covering_a["b"].to_numpy()[apart]))


@lru_cache(maxsize=1)
def _sides(vocabulary: bytes, model: bytes) -> tuple:
    """Both coders, and the written ids with each mark that may follow; a worker process keeps them between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    sides = (byte_level_coder(vocabulary), piece_coder(model))
    return sides, [[np.array([f"{i}{mark}" for i in range(len(side.tokens))], object) for mark in marks]
                   for side, marks in zip(sides, ((",", "|"), (",", ";", "")))]


def _aligned(batches: Iterator[pa.RecordBatch], vocabulary: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    sides, names = _sides(vocabulary, model)
    try:
        yield from _slices(batches, sides, names)
    finally:
        for side in sides:
            side.forget()


def _slices(batches: Iterator[pa.RecordBatch], sides: tuple, names: list) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, max_bytes=SLICE_BYTES):
            texts = [" " + t if t else "" for t in batch["text"].to_pylist()]
            coded = [side.encode(texts) for side in sides]
            fits = coded[0][2] & coded[1][2]
            ids, docs, ends = [], [], []
            for side, (found, count, _) in zip(sides, coded):
                ids.append(found[np.repeat(fits, count)])
                docs.append(np.repeat(np.arange(len(texts)), np.where(fits, count, 0)))
                ends.append(np.cumsum(side.size[ids[-1]]))
            yield _described(batch["id"], ids, docs, ends, names)


def _described(key: pa.Array, ids, docs, ends, names) -> pa.RecordBatch:
    n = len(key)
    i, j = overlaps(docs[0], ends[0], docs[1], ends[1])
    size_a, size_b = (len(side[0]) for side in names)
    linked, times = np.unique((docs[0][i] * size_a + ids[0][i]) * size_b + ids[1][j], return_counts=True)
    pair_ends = np.append(0, np.cumsum(np.bincount(linked // (size_a * size_b), minlength=n))).astype(np.int32)
    pairs = (linked // size_b % size_a) << 32 | linked % size_b

    shared = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(shared, end) for end in ends]
    text = np.empty(len(ids[0]) + len(ids[1]), object)
    at = (np.arange(len(ids[0])) + np.searchsorted(group[1], group[0]),
          np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], side="right"))
    for side in (0, 1):
        closes = np.append(group[side][1:] != group[side][:-1], True)[:len(group[side])].astype(int)
        if side:
            closes += np.append(docs[1][1:] != docs[1][:-1], True)[:len(docs[1])]
        for mark, name in enumerate(names[side]):
            chosen = closes == mark
            text[at[side][chosen]] = name[ids[side][chosen]]
    count = [np.bincount(doc, minlength=n) for doc in docs]
    upto = np.append(0, np.cumsum(count[0] + count[1]))
    pieces = text.tolist()
    last = group[1][np.cumsum(count[1]) - 1] + 1 if len(ids[1]) else np.zeros(n, np.int64)
    groups = np.diff(np.maximum.accumulate(np.append(0, np.where(count[1] > 0, last, 0))))
    return pa.RecordBatch.from_arrays([
        key, *(pa.array(x.astype(np.int64)) for x in (*count, groups, np.bincount(docs[0][i], minlength=n))),
        pa.array(["".join(pieces[a:b]) for a, b in zip(upto[:-1], upto[1:])], pa.string()),
        pa.ListArray.from_arrays(pair_ends, pa.array(pairs)),
        pa.ListArray.from_arrays(pair_ends, pa.array(times.astype(np.int64)))],
        names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The tokens of both tokenizers for every row, and how they overlap.

    Side a is a byte-level BPE ``vocabulary`` (JSON), side b a SentencePiece ``model`` of
    merged pairs; both read the text with a space before it. Returns ``id_col``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping pairs), ``groups`` (the token ids of
    all groups, as ``a1,a2|b1;a3|b2,b3``), and each different pair of ids that overlaps: ``pairs``
    (id of a times 2^32 plus id of b) and ``times``, how often it does.

    A text that is null or empty, or that the tokens of a side do not give back byte for
    byte, has no tokens. Repeated rows stay, and other columns are ignored. A
    single text is handled at once, so memory grows with the longest text.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    number = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("pairs", "times")]
    kind = T.StructType([source.schema["id"], *number, T.StructField("groups", T.StringType()), *lists])
    return source.mapInArrow(lambda batches: _aligned(batches, vocabulary, model), kind).withColumnRenamed("id", id_col)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with each row's links weighed by how many rows hold the same pair of ids.

    ``pairs`` and ``times`` give way to ``count_sum``, the sum of these counts over all links of the row, and
    ``n_best``, the links whose count is the highest of all pairs with the same id of a.
    """
    rows = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    of_a = F.shiftrightunsigned("pair", 32)
    highest = counts.groupBy(of_a.alias("a")).agg(F.max("n").alias("highest"))
    counts = (counts.withColumn("a", of_a).join(highest, "a")
              .select("pair", "n", F.col("n").alias("count"), (F.col("n") == F.col("highest")).alias("best")).checkpoint())
    links = rows.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    small = broadcast_if_small(counts.drop("n"))
    weighed = links.join(small, "pair") if small is not None else join_keys(links, counts, "pair")
    sums = weighed.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return (rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
