"""The prefix tree of conversations: which turns they share, and what sharing saves.

Every turn becomes a 16-byte number: the length of its text, then a digest of
role and text. A conversation is the row of these numbers. Different conversations are dealt
out in sorted order, so a task holds a narrow part of the tree. It builds
adaptive radix trees over some thousand conversations at a time and reports their nodes at the
depths where a turn ends. Nodes that reach into the next tree or task are reported in parts
that add up. A shared first turn or a copied conversation therefore never has to
fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.radix_tree import RadixTree
from tillsight.llm.skew import join_keys

TURN_BYTES = 16
SIZE_BYTES = 4
#: Conversations, and bytes of their turn numbers, in one tree.
TREE_KEYS = 16_384
TREE_BYTES = 8 << 20
#: Conversation ids that one row lists.
LISTED_IDS = 50_000

_NODES = ("depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, node binary, parent_conv_id long, parent binary")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_keys: int = TREE_KEYS,
                      listed_ids: int = LISTED_IDS) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; turns count in the order of ``turn``, null first, and
    turns with the same number in an order that depends on their content only. ``conversations`` may list
    more ``conv_id``, which have no turns. A node at depth d stands for all conversations that start with the same
    d turns, equal in role and text; the root at depth 0 for all. Columns: ``conv_id``, the smallest of them;
    ``depth``; ``parent_conv_id``, that of the node one turn up, null for the root; ``n_convs``; ``n_children``;
    ``n_leaves``, the nodes without children below it or itself; ``saved_tokens``, the bytes of text that need no second
    copy in it and below if each node keeps its last text once; and ``ends_sha256``, the hash of the ids of
    conversations that end here, ascending, with commas between.

    Null roles and texts count as empty. Rows without ``conv_id`` are left out. Without any
    conversation there is no node. Other columns are ignored. One conversation is handled as a whole, with 16 bytes for
    each turn.
    """
    paths = _distinct_paths(_paths(turns, conversations), listed_ids).withColumn("part", F.spark_partition_id()).checkpoint()
    edges = {part: shared for part, *shared in _edges(paths).collect()}
    nodes = paths.mapInArrow(lambda batches: _nodes(batches, edges, tree_keys), _NODES).checkpoint()
    split = nodes.where("node is not null").groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).checkpoint()
    upper = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    whole = nodes.where("node is null")
    below = whole.drop("node", "parent_conv_id").unionByName(split.drop("node")).where("parent is not null")
    top = whole.where("parent is null").drop("node").unionByName(
        split.where("parent is null").drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return top.unionByName(join_keys(below, upper, "parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation with the numbers of its turns, one after the other."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    number = F.concat(size, F.substring(digest, 1, 2 * (TURN_BYTES - SIZE_BYTES)))
    paths = turns.where("conv_id is not null").select("conv_id", F.struct("turn", number.alias("number")).alias("at"))
    if conversations is not None:
        paths = paths.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", F.lit(None).cast(paths.schema["at"].dataType).alias("at")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: t["number"]), "")
    return paths.groupBy("conv_id").agg(F.unhex(joined).alias("path"))


def _distinct_paths(paths: DataFrame, listed_ids: int) -> DataFrame:
    """Each path once, in sorted partitions, with its conversations' count, smallest id and hash of ids.

    Ids are first listed in parts, so that copies of one conversation are dealt out over many tasks.
    """
    listed = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: _listed(batches, listed_ids), "path binary, conv_id long, n_convs long, ids binary")
    return listed.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _hashed, "path binary, conv_id long, n_convs long, ends_sha256 string")


def _listed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    path, ids, rows = None, [], []
    for batch in batches:
        for now, conv in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
            if ids and (now != path or len(ids) == most):
                rows.append((path, ids[0], len(ids), ",".join(map(str, ids)).encode()))
                ids = []
            path = now
            ids.append(conv)
        if rows:
            yield _table(rows, "path conv_id n_convs ids", "binary int64 int64 binary")
            rows = []
    if ids:
        yield _table([(path, ids[0], len(ids), ",".join(map(str, ids)).encode())],
                     "path conv_id n_convs ids", "binary int64 int64 binary")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = "path conv_id n_convs ends_sha256", "binary int64 int64 string"
    path, smallest, n, digest, rows = None, None, 0, None, []
    for batch in batches:
        for now, conv, count, ids in zip(*(batch[c].to_pylist() for c in ("path", "conv_id", "n_convs", "ids"))):
            if digest is not None and now == path:
                n += count
                digest.update(b"," + ids)
                continue
            if digest is not None:
                rows.append((path, smallest, n, digest.hexdigest()))
            path, smallest, n, digest = now, conv, count, sha256(ids)
        if rows:
            yield _table(rows, names, kinds)
            rows = []
    if digest is not None:
        yield _table([(path, smallest, n, digest.hexdigest())], names, kinds)


def _table(rows: list[tuple], names: str, kinds: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names.split())
    return pa.RecordBatch.from_arrays([pa.array(list(c), getattr(pa, kind)()) for c, kind in zip(columns, kinds.split())],
                                      names=names.split())


def _edges(paths: DataFrame) -> DataFrame:
    """For each partition, the turns its first path shares with the path before it, and its last with the next.

    One row per partition, so the window over all of them stays small. -1: there is none.
    """
    order = Window.orderBy("part")
    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, first, last, before, after = (column.to_pylist() for column in batch.columns)
            yield _table([(p, _shared_turns(b, f), _shared_turns(l, a))
                          for p, f, l, b, a in zip(part, first, last, before, after)], "part before after", "int32 int64 int64")

    return ends.select("part", "first", "last", F.lag("last").over(order).alias("before"),
                       F.lead("first").over(order).alias("after")).mapInArrow(shared, "part int, before long, after long")


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common at the start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    end = min(len(a), len(b))
    at = next((i for i in range(0, end, TURN_BYTES) if a[i:i + TURN_BYTES] != b[i:i + TURN_BYTES]), end)
    return at // TURN_BYTES


def _nodes(batches: Iterator[pa.RecordBatch], edges: dict[int, list[int]], tree_keys: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition's sorted paths, tree by tree."""
    names = [field.split()[0] for field in _NODES.split(", ")]
    kinds = " ".join({"long": "int64"}.get(field.split()[1], field.split()[1]) for field in _NODES.split(", "))
    held, size, before, part = [], 0, -1, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("path", "n_convs", "conv_id", "ends_sha256", "part"))):
            if part is None:
                part = row[4]
                before = edges[part][0]
            if len(held) >= tree_keys or size >= TREE_BYTES:
                after = _shared_turns(held[-1][0], row[0])
                yield _table(tree_nodes(held, before, after), " ".join(names), kinds)
                held, size, before = [], 0, after
            held.append(row[:4])
            size += len(row[0])
    if held:
        yield _table(tree_nodes(held, before, edges[part][1]), " ".join(names), kinds)


def tree_nodes(rows: list[tuple], before: int, after: int) -> list[tuple]:
    """The nodes of a tree over sorted (path, n_convs, conv_id, hash) rows.

    The first path shares ``before`` turns with the path ahead of these rows, the last one ``after`` turns with the path
    that follows. Nodes that they share get a name in ``node``; their figures are
    this tree's part, and a node, its text and its place as a child count where it begins.
    """
    tree, nodes, new, below = RadixTree(), [], [], {}
    for i, row in enumerate(rows):
        tree.insert(row[0], (i, *row[1:]))
    for part in tree.bottom_up():
        # Of everything below: first and last row, members, smallest id, topmost nodes, leaves and savings.
        first, last, n, conv, heads, leaves, saved, ends = len(rows), -1, 0, None, [], 0, 0, None
        if part.value is not None:
            first = last = part.value[0]
            n, conv, ends = part.value[1:]
        for _, child in part.children.items() if part.children else ():
            f, l, m, c, h, v, s = below.pop(id(child))
            first, last, n, conv = min(first, f), max(last, l), n + m, c if conv is None else min(conv, c)
            heads, leaves, saved = heads + h, leaves + v, saved + s
        lowest = part.end // TURN_BYTES
        highest = part.start // TURN_BYTES + 1 if part is not tree.root else 0
        for depth in range(lowest, highest - 1, -1):
            begun = not (first == 0 and depth <= before)
            goes_on = last == len(rows) - 1 and depth <= after
            at = depth * TURN_BYTES
            text = int.from_bytes(rows[last][0][at - TURN_BYTES:at - TURN_BYTES + SIZE_BYTES], "big") if depth else 0
            leaves += 0 if heads or goes_on else 1
            saved += text * (n - begun)
            name = None if begun and not goes_on else sha256(rows[last][0][:at]).digest()
            for head in heads:
                nodes[head][8:] = (conv, None) if name is None else (None, name)
            nodes.append([depth, n, conv, sum(new[h] for h in heads), leaves, saved, ends, name, None, None])
            new.append(begun)
            heads, ends = [len(nodes) - 1], None
        below[id(part)] = (first, last, n, conv, heads, leaves, saved)
    return nodes
