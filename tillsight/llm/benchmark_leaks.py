"""Benchmark items that documents quote, word for word or with a few edits.

A passage within ``k`` edits of an item leaves at least one of ``k + 1`` pieces
of the item untouched. So each item is cut into that many pieces, one automaton
finds the pieces of all items in a text, and only around a piece is the edit
distance computed, a whole column of the table per step (Myers' bit vectors).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERROR = 0.05
MIN_CHARS = 40
#: Characters of items matched in one pass over the documents; more items take more passes.
BLOCK_CHARS = 4_000_000

_WORD = re.compile(r"\w+")


def plain(text: str) -> str:
    """Lower-case words joined by single spaces."""
    return " ".join(_WORD.findall(text.lower()))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between the pattern and any part of the text, and where that part ends."""
    masks: dict[str, int] = defaultdict(int)
    for i, ch in enumerate(pattern):
        masks[ch] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for at, ch in enumerate(text, 1):
        same = masks.get(ch, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal & full
        if distance < best[0]:
            best = (distance, at)
    return best


class LeakFinder:
    """Finds a set of items in texts."""

    def __init__(self, items: list[tuple], max_error: float):
        self.items = {key: (text, int(max_error * len(text))) for key, text in enumerate(plain(t) for _, t in items)}
        pieces = defaultdict(list)
        for key, (text, budget) in self.items.items():
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((key, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Per item found: its number, the edit distance, and the passage's start and end in the text."""
        words = plain(text)
        starts = defaultdict(set)
        for end, (length, places) in self.pieces.iter(words):
            for key, offset in places:
                starts[key].add(end + 1 - length - offset)
        found = []
        for key, places in sorted(starts.items()):
            item, budget = self.items[key]
            match = self._verify(item, budget, words, sorted(places))
            if match:
                found.append((key, match[0], *_original_span(text, match[1], match[2])))
        return found

    @staticmethod
    def _verify(item: str, budget: int, words: str, places: list[int]) -> tuple[int, int, int] | None:
        exact = words.find(item)
        if exact >= 0:
            return 0, exact, exact + len(item)
        best, at = None, 0
        while at < len(places):
            low = high = places[at]
            while at < len(places) and places[at] <= high + budget:
                high, at = places[at], at + 1
            window_start = max(0, low - budget)
            window = words[window_start:high + len(item) + budget]
            distance, end = best_match(item, window)
            if distance <= budget and (best is None or distance < best[0]):
                length = best_match(item[::-1], window[:end][::-1])[1]
                best = (distance, window_start + end - length, window_start + end)
        return best


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The part of the text whose words cover this part of its plain form."""
    at, first, last = 0, None, 0
    for word in _WORD.finditer(text):
        size = len(word.group().lower())
        if first is None and at + size > start:
            first = word.start()
        if at >= end:
            break
        last = word.end()
        at += size + 1
    return first or 0, last


def leaks(text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
          max_error: float = MAX_ERROR, min_chars: int = MIN_CHARS) -> Column:
    """The benchmark items that a text quotes: an array of ``item``, ``distance``, ``start``, ``end``.

    An item is quoted if a part of the text differs from it by at most
    ``max_error`` edits per character, once both are reduced to lower-case
    words. ``start`` and ``end`` are character offsets in the text as it is; each
    item is reported once per text, at its closest match. Null and empty texts
    quote nothing. Items that are null or have under ``min_chars`` characters
    are left out: ordinary phrases would match them. Items are read in blocks of
    bounded size, each an automaton of its own, so a benchmark may be large.
    """
    item_type = benchmark.schema[item_col].dataType
    found = [F.array().cast(f"array<struct<item:{item_type.simpleString()},distance:int,start:int,end:int>>")]
    for block in _blocks(benchmark.select(item_col, item_text_col), min_chars):
        found.append(_finder(block, max_error, item_type)(text))
    return F.concat(*found)


def _blocks(items: DataFrame, min_chars: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for key, text in items.toLocalIterator():
        if text is None or len(plain(text)) < min_chars:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += len(text)
    if block:
        yield block


def _finder(items: list[tuple], max_error: float, item_type):
    @F.arrow_udf(f"array<struct<item:{item_type.simpleString()},distance:int,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(items, max_error)
        kind = pa.array([key for key, _ in items]).type
        row = pa.list_(pa.struct([("item", kind), ("distance", pa.int32()), ("start", pa.int32()),
                                  ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"item": items[key][0], "distance": distance, "start": start, "end": end}
                             for key, distance, start, end in finder.find(text.as_py() or "")]
                            for text in texts], row)

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               **options) -> DataFrame:
    """One row per document and benchmark item it quotes: ``id_col``, ``item_id``, ``distance``, ``start``, ``end``.

    See :func:`leaks` for what counts. Repeated rows give repeated results, and
    other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("id"), F.explode(leaks(F.col(text_col), benchmark, **options)).alias("leak"))
    return found.select(F.col("id").alias(id_col), F.col("leak.item").alias("item_id"), "leak.distance",
                        "leak.start", "leak.end")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents, in their columns, that quote no benchmark item (see :func:`leaks`)."""
    return docs.where(F.size(leaks(docs[text_col], benchmark, **options)) == 0)
