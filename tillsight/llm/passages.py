"""Passages that repeat across documents, found by hashing stretches of text.

Texts are cut at line ends and at words whose hash is the smallest nearby: the
same words are cut at the same places wherever they stand, so a passage is found
inside a longer paragraph too. A stretch runs from one cut to another and is just
long enough to count as a passage. Equal stretches are grouped over the whole
corpus, and overlapping repeated stretches of a document are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tillsight.llm.words import Words, mix, text_bytes, text_slices

MIN_WORDS = 25
#: A cut needs the smallest hash among this many words on either side.
REACH = 3
#: Base of the rolling hash, and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _cuts(words: Words, newlines: np.ndarray) -> np.ndarray:
    """Whether there is a cut after each word."""
    n = len(words.hash)
    pair = words.hash.copy()
    pair[1:] += words.hash[:-1] * np.uint64(3)
    pair = mix(pair)
    smallest = np.ones(n, bool)
    for step in range(1, REACH + 1):
        smallest[step:] &= pair[step:] < pair[:-step]
        smallest[:-step] &= pair[:-step] < pair[step:]
    ends = smallest
    ends[:-1] |= (newlines[1:] != newlines[:-1]) | (words.text[1:] != words.text[:-1])
    ends[-1:] = True
    return ends


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n``, modulo 2 ** 64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def _stretches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole):
            words = Words.of(batch["text"])
            if len(words.hash):
                yield _stretch_rows(batch, words, min_words)


def _spans(begins: np.ndarray, ends: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last unit of the shortest stretches of ``min_words`` from each unit on, and up to each unit.

    Both are needed to cover a repeated passage from its first cut to its last.
    """
    unit = np.arange(len(begins))
    last = np.searchsorted(ends, begins + min_words - 1)
    first = np.searchsorted(begins, ends - min_words + 1, side="right") - 1
    onward = owner[np.minimum(last, len(unit) - 1)] == owner
    onward &= last < len(unit)
    back = (first >= 0) & (owner[first] == owner) & (last[first] != unit)
    return np.append(unit[onward], first[back]), np.append(last[onward], unit[back])


def _stretch_rows(batch: pa.RecordBatch, words: Words, min_words: int) -> pa.RecordBatch:
    data, offsets = text_bytes(pc.utf8_lower(batch["text"]))  # as the words were read; letters keep their places
    n = len(words.hash)
    ends = np.flatnonzero(_cuts(words, np.cumsum(data == 10)[words.start]))
    begins = np.append(0, ends[:-1] + 1)
    first, last = _spans(begins, ends, words.text[begins], min_words)
    begins, ends = begins[first], ends[last]
    total = np.append(np.uint64(0), np.cumsum(words.hash * _powers(_BASE, n - 1)))
    digest = mix((total[ends + 1] - total[begins]) * _powers(_INVERSE, n - 1)[begins])
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    # The last byte of a word: the last that is no white space before the next word.
    solid = np.maximum.accumulate(np.where(data > 32, np.arange(1, len(data) + 1), 0))
    next_start = np.append(words.start[1:], len(data))
    owner = words.text[begins]
    base = chars[offsets[owner]]
    first_word = np.searchsorted(words.text, np.arange(words.n_texts))[owner]
    return pa.RecordBatch.from_arrays(
        [batch["id"].take(pa.array(owner)), pa.array(digest.view(np.int64)),
         *(pa.array(x.astype(np.int32)) for x in (
             begins - first_word, ends - begins + 1, chars[words.start[begins]] - base,
             chars[solid[next_start[ends] - 1]] - base))],
        names=["id", "digest", "word", "words", "start", "end"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage that an earlier document or place holds already: ``id_col``, ``start``, ``end``, ``words``, ``first_id``.

    Each word of a passage is part of at least ``min_words`` successive words that
    stand just so in one earlier document; where such stretches overlap, they are
    listed as one passage, even if they come from several documents. The earliest occurrence, by id and then position, is the one to keep and is
    not listed. ``start`` and ``end`` are character offsets in the text as it
    is, ``words`` the passage's length, ``first_id`` the first document that has
    its beginning. Case and spacing make no difference. Of a passage inside a paragraph
    up to about six words at either edge are not counted, so ``min_words`` of 25
    finds all passages of 50 words or more, while shared phrases, titles and
    licence lines stay.

    Rows with equal ids count as one document, and so do null ids. Null and empty
    texts have no passages. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = StructType().add("id", texts.schema["id"].dataType).add("digest", LongType())
    for name in ("word", "words", "start", "end"):
        shape = shape.add(name, IntegerType())
    stretches = texts.mapInArrow(lambda batches: _stretches(batches, min_words), shape)
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "word")
    firsts = (stretches.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    repeats = (stretches.join(firsts, "digest").where(~place.eqNullSafe(F.col("first")))
               .select("id", "word", "words", "start", "end", F.col("first.id").alias("first_id")))
    in_text = Window.partitionBy("id").orderBy("word", "start")
    covered = F.max(F.col("word") + F.col("words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = (repeats.withColumn("opens", F.when(F.col("word") < covered, 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(in_text)))
    return (runs.groupBy("id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("words"),
                 F.min_by("first_id", "word").alias("first_id"))
            .select(F.col("id").alias(id_col), "start", "end", "words", "first_id"))


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, in their columns, with the listed passages taken out of their texts."""
    spans = (passages.groupBy(F.col(id_col).alias("owner"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    piece = lambda s, end: F.substring(text, s["at"] + 1, end - s["at"])
    cut = F.aggregate("spans", state, lambda s, x: F.struct(F.concat(s["done"], piece(s, x["start"])).alias("done"),
                                                            x["end"].alias("at")),
                      lambda s: F.concat(s["done"], piece(s, F.length(text))))
    return (rows.join(spans, F.col("row")[id_col].eqNullSafe(F.col("owner")), "left")
            .select(*[F.when(F.col("spans").isNotNull(), cut).otherwise(text).alias(c) if c == text_col
                      else F.col("row")[c].alias(c) for c in docs.columns]))
