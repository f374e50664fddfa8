"""Words and word shingles of many texts at once, as flat NumPy arrays.

Python tasks that look at every word of a corpus cannot afford a Python object
per word. These helpers read the UTF-8 buffer of an Arrow string column and
hash all its words in a few array operations. Hashes depend only on the bytes
of a word, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made of them take about 50 times as much.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODE[:33] = 0  # white space and control characters separate words
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, dtype=np.uint64))


def array_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs that hold at most ``max_bytes`` each (one text at least)."""
    for at, end in _slices(texts, max_bytes):
        yield texts.slice(at, end - at)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold at most ``max_bytes`` of text each (one row at least)."""
    for at, end in _slices(batch[column], max_bytes):
        yield batch.slice(at, end - at)


def _slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield at, end
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of some texts in order: hash, index of the text, first byte in the joined bytes."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> Words:
        """Split at white space; ``lower`` makes case irrelevant."""
        data, offsets = text_bytes(pc.utf8_lower(texts) if lower else texts)
        if not len(data):
            none = np.zeros(0, np.int64)
            return cls(none.astype(np.uint64), none, none, len(texts))
        inside = data > 32
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[first] = inside[first]
        start = np.flatnonzero(begins)
        text = np.searchsorted(offsets, start, side="right") - 1
        if not len(start):
            return cls(np.zeros(0, np.uint64), text, start, len(texts))
        span = np.diff(np.append(start, len(data)))
        place = np.arange(start[0], len(data)) - np.repeat(start, span)
        codes = _BYTE_CODE[data[start[0]:]] * _POWERS[place & (len(_POWERS) - 1)]
        return cls(mix(np.add.reduceat(codes, start - start[0])), text, start, len(texts))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words and their texts; a shorter text is one shingle."""
        n = len(self.hash)
        total = np.zeros(n, np.uint64)
        whole = np.ones(n, bool)
        for j in range(min(k, n)):
            same = np.zeros(n, bool)
            same[:n - j] = self.text[j:] == self.text[:n - j]
            total[same] += mix(self.hash[j:][same[:n - j]] + np.uint64(j + 1))
            whole &= same
        if n < k:
            whole[:] = False
        if n:
            opens = np.append(True, self.text[1:] != self.text[:-1])
            short = np.bincount(self.text, minlength=self.n_texts)[self.text] < k
            whole |= opens & short
        return mix(total[whole]), self.text[whole]
