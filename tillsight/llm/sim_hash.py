"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits; similar texts differ in few of them. Pairs within
``max_bits`` bits are found by the generalised pigeonhole principle: the bits are cut
into m parts with a threshold each, which sum to ``max_bits`` - m + 1, so every such
pair stays within the threshold of at least one part. Bits that vary together
share a part, and thresholds are allotted by dynamic programming so that the
expected number of candidates and index rows is least; a part may get none.

A part with threshold t is looked up with t of its bits left out, for every choice
of t bits. What is compared in a lookup is a mask of bits, and texts that agree
under a mask share a bucket. A bucket with too many different fingerprints is cut
again: its pairs still differ in at most ``max_bits`` of the bits outside the mask, so one of
``max_bits`` + 1 parts of those bits agrees as well. This repeats until every bucket is
small, so no group grows with the corpus and no link is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from tillsight.llm.graphs import components
from tillsight.llm.skew import join_keys

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
#: Fingerprints that one bucket may hold; beyond that it is cut again.
BUCKET_ROWS = 4096
#: Bytes of a text that are split into words at once.
PART_BYTES = 1 << 20
#: Moving one row to its bucket costs about as much as comparing so many pairs.
ROW_COST = 500

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, k: int = SHINGLE_WORDS) -> Iterator[list[bytes]]:
    """All runs of ``k`` words joined by single spaces, some at a time; a shorter text is one run."""
    at, before, short = 0, [], True
    while at < len(text):
        gap = _SPACE.search(text, at + PART_BYTES)
        end = gap.start() if gap else len(text)
        words = before + text[at:end].lower().split()
        if len(words) >= k:
            short = False
            yield [b" ".join(run) for run in zip(*(words[i:] for i in range(k)))]
        at, before = end, words[max(0, len(words) - k + 1):]
    if short and before:
        yield [b" ".join(before)]


def fingerprint(text: bytes, k: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 if set in the hashes of over half of all shingles; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for part in shingles(text, k):
        hashes = np.frombuffer(b"".join([xxh64_digest(s, SEED) for s in part]), np.uint8)
        bits = np.unpackbits(hashes.reshape(-1, 8), axis=1)
        # Sums of up to 255 bits fit a byte, which adds 64 columns at once.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(s.as_buffer().to_pybytes() if s.is_valid else b"", k) for s in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"])


def joint_bits(prints: DataFrame) -> np.ndarray:
    """For every two of the 64 bits, how many fingerprints have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy(zero_copy_only=False)).astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([both.ravel().astype(np.int64)], pa.list_(pa.int64()))], names=["n"])

    sums = (prints.select("fingerprint").mapInArrow(count, "n array<long>")
            .select(F.posexplode("n")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect())
    return np.array([r["n"] for r in sums], float).reshape(64, 64) if sums else np.zeros((64, 64))


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 bits per fingerprint, the highest bit first."""
    return np.unpackbits(np.ascontiguousarray(prints).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The 64 bits in groups of about equal size; bits that vary together share a group."""
    p = both.diagonal() / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for size in (len(g) for g in np.array_split(np.arange(64), parts)):
        group = [max(free, key=lambda b: alike[b, free].sum())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: alike[b, group].sum()))
        free = [b for b in free if b not in group]
        groups.append(sorted(group))
    return groups


def allot_thresholds(groups: list[list[int]], both: np.ndarray, total: int, max_bits: int) -> tuple[float, list[int]]:
    """The least cost, and the threshold of each group: -1 for a group that is not looked up.

    Two fingerprints differ in a bit with probability 2p(1-p); the chance of at
    most t differences within a group gives its expected candidates.
    """
    p = both.diagonal() / max(total, 1)
    states = {0: (0.0, [])}  # by sum of thresholds so far, each raised by one
    for group in groups:
        differ = np.array([1.0])
        for b in group:
            q = 2 * p[b] * (1 - p[b])
            differ = np.convolve(differ, [1 - q, q])
        price = [0.0] + [comb(len(group), t) * total * (ROW_COST + total / 2 * differ[:t + 1].sum())
                         for t in range(max_bits + 1)]
        grown = {}
        for used, (cost, chosen) in states.items():
            for t, more in enumerate(price[:max_bits + 2 - used]):
                if cost + more < grown.get(used + t, (np.inf,))[0]:
                    grown[used + t] = (cost + more, chosen + [t - 1])
        states = grown
    return states[max_bits + 1]


def choose_masks(both: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[int]:
    """The bit masks under which fingerprints are compared, for the cheapest number of parts."""
    plans = []
    for parts in range(2, max_bits + 4):
        groups = group_bits(both, total, parts)
        plans.append((*allot_thresholds(groups, both, total, max_bits), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [_mask(set(group) - set(out)) for group, t in zip(groups, thresholds) if t >= 0
            for out in combinations(group, t)]


def _mask(bits) -> int:
    """A mask as a signed 64-bit number; bit 0 is the highest."""
    mask = sum(1 << (63 - b) for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def finer_masks(mask: int, max_bits: int = MAX_BITS) -> list[int]:
    """The mask with one of ``max_bits`` + 1 parts of all other bits added, for each part."""
    inside = [b for b in range(64) if mask >> (63 - b) & 1]
    outside = [b for b in range(64) if b not in inside]
    return [_mask([*inside, *outside[i::max_bits + 1]]) for i in range(min(max_bits + 1, len(outside)))]


def _close_pairs(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, whose rows arrive together: at most one for each row."""
    rest = None
    for batch in batches:
        now = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("mask", "value", "fingerprint")])
        now = now if rest is None else np.concatenate([rest, now], axis=1)
        if not now.shape[1]:
            continue
        changes = np.flatnonzero((now[:2, 1:] != now[:2, :-1]).any(axis=0))
        last = changes[-1] + 1 if len(changes) else 0
        rest = now[:, last:]
        yield _linked(now[:, :last], max_bits)
    if rest is not None:
        yield _linked(rest, max_bits)


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Each row with the first row of its bucket that links reach from it, if that is another."""
    n = rows.shape[1]
    changes = np.append(False, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[:n]
    bucket, prints = np.cumsum(changes), rows[2]
    a, b, i = [], [], np.arange(n)
    for step in range(1, n):
        i = i[i + step < n]
        i = i[bucket[i] == bucket[i + step]]
        if not len(i):
            break
        near = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= max_bits]
        a.append(near)
        b.append(near + step)
    root = np.arange(n)
    if a:
        a, b = np.concatenate(a), np.concatenate(b)
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            for side in (root[a], root[b], a, b):
                np.minimum.at(root, side, low)
            root = root[root]
            if (root == before).all():
                break
    moved = root != np.arange(n)
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], names=["a", "b"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS,
                      masks: list[int] | None = None) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has each ``fingerprint`` once. Not every close pair is returned, but
    each is connected through links. ``masks`` replaces the choice by cost.
    """
    spark = prints.sparkSession
    bucket_rows = max(bucket_rows, 2 ** max_bits)  # as many differ only in bits that a link may change
    if masks is None:
        both = joint_bits(prints)
        masks = choose_masks(both, prints.count(), max_bits)
    rows = prints.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    found = spark.createDataFrame([], "a long, b long")
    while True:
        rows = rows.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint")
        sizes = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
        small = rows.join(sizes.where(F.col("n") <= bucket_rows).drop("n"), ["mask", "value"])
        found = found.union(small.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(
            lambda batches: _close_pairs(batches, max_bits), "a long, b long")).checkpoint()
        large = sizes.where(F.col("n") > bucket_rows)
        crowded = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not crowded:
            return found
        finer = spark.createDataFrame([(m, f) for m in crowded for f in finer_masks(m, max_bits)], "mask long, finer long")
        rows = (join_keys(rows.withColumn("bucket", F.struct("mask", "value")),
                          large.select(F.struct("mask", "value").alias("bucket"), "n"), "bucket")
                .join(F.broadcast(finer), "mask").select("fingerprint", F.col("finer").alias("mask")).checkpoint())


def near_duplicates_by_bits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                            bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The fingerprint and group of every row: ``id_col``, ``fingerprint``, ``component_id``.

    A-Z count as lower case and white space (blank, tab to carriage return)
    separates words. Rows are linked when their fingerprints, given as 16
    hexadecimal digits, differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links reach, the row's own included.

    Null, empty and blank texts have fingerprint zero and are linked like others. A text
    shorter than a shingle is one shingle. Repeated rows stay. Null ids are
    passed over in ``component_id``, which is null if a group has no other.
    Other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    kind = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])
    prints = source.mapInArrow(lambda batches: _fingerprints(batches, shingle_words), kind).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    found = components(link_fingerprints(distinct, max_bits, bucket_rows))
    placed = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", "n", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    members = placed.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    placed = placed.select("fingerprint", "component", F.col("n").alias("rows"))
    placed = join_keys(placed, members, "component").select("fingerprint", F.col("rows").alias("n"), "component_id")
    return join_keys(prints, placed.checkpoint(), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
