"""Token ids of texts whose words can be encoded one by one."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np

#: Characters of remembered words, after which a task starts afresh. They take about 20 times as many bytes.
REMEMBERED_CHARS = 6_000_000


class Numbers(dict):
    """Numbers given to keys in the order they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordCoder:
    """Token ids of many texts; each different word is encoded once and remembered for a while."""

    def __init__(self, words: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes] | None = None,
                 lossless: bool = False):
        self.words, self.encode_words, self.tokens = words, encode, tokens
        self.lossless = lossless or tokens is None
        self.remembered_chars = REMEMBERED_CHARS
        self.size = np.array([len(t) for t in tokens or ()])
        self.forget()

    def forget(self) -> None:
        self.number, self.chars = Numbers(), 0
        self.ids, self.starts, self.exact = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, the number of ids per text, and whether a text's tokens give back its bytes."""
        if self.chars > self.remembered_chars:
            self.forget()
        words, before = [self.words(t) for t in texts], len(self.number)
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
        new = list(islice(reversed(self.number), len(self.number) - before))[::-1]
        if new:
            found = self.encode_words(new)
            self.chars += sum(map(len, new))
            self.exact = np.append(self.exact, np.ones(len(new), bool) if self.lossless else [
                b"".join([self.tokens[i] for i in ids]) == w.encode() for w, ids in zip(new, found)])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(list(map(len, found))))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int64))
        first, count = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        of_text = np.repeat(np.arange(len(texts)), n_words)
        return (ids, np.bincount(of_text, count, len(texts)).astype(np.int64),
                np.bincount(of_text, ~self.exact[word], len(texts)) == 0)
