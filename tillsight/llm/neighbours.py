"""Approximate nearest neighbours by inner product: a neighbour graph and a greedy search over it.

The graph is built by NN-descent. Vectors that random planes put close together
start as neighbours; then all vectors that share a neighbour are compared with
each other, and each keeps its best, again and again until hardly any neighbour
is new. A search walks from a
vector to those that count it as a neighbour, always on from the best found.

Equal vectors are one node, so a vector that is repeated any number of times
costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEGREE = 24
PLANE_ROUNDS, PLANE_BLOCK = 10, 512
DESCENT_BLOCK = 128
#: The descent ends when a round replaces no more than this share of all neighbours.
SETTLED = 0.01
#: Candidates a search keeps, and how many of them it follows per step.
BEAM, STEP = 320, 64
MAX_STEPS = 12

_LIST = "node long, ids array<long>, scores array<float>"


def _lists(ids: list[np.ndarray], scores: list[np.ndarray]) -> list[pa.Array]:
    ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    flat = [np.concatenate(x) if x else np.zeros(0) for x in (ids, scores)]
    return [pa.ListArray.from_arrays(ends, pa.array(flat[0].astype(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(flat[1].astype(np.float32)))]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stored half-precision vectors as rows."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(len(vectors), -1).astype(np.float32)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Runs of rows with one key, in parts of at most ``size``: key, nodes, vectors."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        key = table["key"].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else [0]
        cuts = [c for a, b in zip(starts, starts[1:]) for c in range(a, b, size)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            yield key[a], part["node"].to_numpy(), part["vector"].combine_chunks()
        rest = table.slice(cuts[-1]).combine_chunks().to_batches()[0] if cuts else None
    if rest is not None:
        yield rest["key"][0].as_py(), rest["node"].to_numpy(), rest["vector"]


def _compare_blocks(size: int, keep: int):
    """All vectors of a block are compared; each gets its best ``keep``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ids, scores = [], [], []
        for _, node, vectors in _blocks(batches, size):
            x = _matrix(vectors)
            near = x @ x.T
            np.fill_diagonal(near, -np.inf)
            k = min(keep, len(node) - 1)
            if k > 0:
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                nodes.append(node)
                ids += list(node[best])
                scores += list(np.take_along_axis(near, best, axis=1))
            if len(ids) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), *_lists(ids, scores)],
                                                 names=["node", "ids", "scores"])
                nodes, ids, scores = [], [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), *_lists(ids, scores)],
                                             names=["node", "ids", "scores"])

    return compare


def _best(ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``keep`` different ids, best first."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    _, first = np.unique(ids, return_index=True)
    first = np.sort(first)[:keep]
    return ids[first], scores[first]


def _keep_best(keep: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_best(np.concatenate([x.values.to_numpy() for x in i.values]) if len(i.values) else np.zeros(0),
                           np.concatenate([x.values.to_numpy() for x in s.values]) if len(i.values) else np.zeros(0),
                           keep) for i, s in zip(batch["ids"], batch["scores"])]
            yield pa.RecordBatch.from_arrays([batch["node"], *_lists([f[0] for f in found], [f[1] for f in found])],
                                             names=["node", "ids", "scores"])

    return merge


def _merged(lists: DataFrame, keep: int) -> DataFrame:
    """One list per node with the best of all its lists."""
    return (lists.groupBy("node").agg(F.collect_list("ids").alias("ids"), F.collect_list("scores").alias("scores"))
            .mapInArrow(_keep_best(keep), _LIST))


def _sorted_blocks(rows: DataFrame, *within: str) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", *within)


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE, settled: float = SETTLED) -> DataFrame:
    """``node``, ``ids`` and ``scores``: the ``degree`` nearest found for each row of ``nodes`` (``node``, ``vector``)."""
    @F.arrow_udf("array<long>")
    def places(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) if len(vectors) else np.zeros((0, 1), np.float32)
        planes = np.random.default_rng(11).standard_normal((x.shape[1], PLANE_ROUNDS * 24)).astype(np.float32)
        sides = (x @ planes > 0).reshape(len(x), PLANE_ROUNDS, 24)
        return pa.array(list((sides * (1 << np.arange(24, dtype=np.int64))).sum(axis=2)), pa.list_(pa.int64()))

    # Ranges of the planes' codes keep a crowded region from landing in one task.
    spread = nodes.select("node", "vector", F.posexplode(places("vector")).alias("round", "place"))
    ordered = (spread.repartitionByRange("round", "place", "node").sortWithinPartitions("round", "place", "node")
               .select(F.col("round").cast("long").alias("key"), "node", "vector"))
    graph = _merged(ordered.mapInArrow(_compare_blocks(PLANE_BLOCK, degree), _LIST), degree).checkpoint()
    changed = 1.0
    while changed > settled:
        sharing = _sorted_blocks(_listed_by(graph, nodes), "node")
        better = sharing.mapInArrow(_compare_blocks(DESCENT_BLOCK, degree // 2), _LIST)
        before, graph = graph, _merged(graph.union(better), degree).checkpoint()
        changed = _new_share(before, graph)
    return graph


def _new_share(before: DataFrame, after: DataFrame) -> float:
    """The share of all neighbours in ``after`` that ``before`` does not list for the same node."""
    old = before.select("node", F.col("ids").alias("old"))
    new = F.size(F.array_except("ids", F.coalesce("old", F.array().cast("array<long>"))))
    return after.join(old, "node", "left").agg(F.sum(new) / F.sum(F.size("ids"))).first()[0] or 0.0


def _listed_by(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node (``key``) those that list it as a neighbour, with their vectors."""
    return graph.join(nodes, "node").select(F.explode("ids").alias("key"), "node", "vector")


def _adjacency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, node, vectors in _blocks(batches, DESCENT_BLOCK):
        yield pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([node.tolist()], pa.list_(pa.int64())),
             pa.array([b"".join(vectors.to_pylist())], pa.binary())], names=["key", "ids", "vectors"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a query with the neighbours of one node; keep what beats the end of its beam."""
    for batch in batches:
        ids, scores = [], []
        for query, bar, near, vectors in zip(*(batch[c] for c in ("query", "bar", "ids", "vectors"))):
            q = np.frombuffer(query.as_py(), np.float32)
            score = np.frombuffer(vectors.as_py(), np.float16).reshape(-1, len(q)).astype(np.float32) @ q
            good = score > bar.as_py()
            ids.append(near.values.to_numpy()[good])
            scores.append(score[good])
        yield pa.RecordBatch.from_arrays([batch["node"], *_lists(ids, scores)], names=["node", "ids", "scores"])


def _next_beam(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what was found into each beam, and choose the best nodes not followed yet."""
    for batch in batches:
        ids, scores, followed, chosen, bars = [], [], [], [], []
        for old, old_scores, seen, new, new_scores in zip(*(batch[c] for c in (
                "ids", "scores", "followed", "new_ids", "new_scores"))):
            more = [x.values.to_numpy() for x in new.values] if new.is_valid else []
            more_scores = [x.values.to_numpy() for x in new_scores.values] if new.is_valid else []
            i, s = _best(np.concatenate([old.values.to_numpy(), *more]),
                         np.concatenate([old_scores.values.to_numpy(), *more_scores]), BEAM)
            seen = seen.values.to_numpy()
            step = i[~np.isin(i, seen)][:STEP]
            ids.append(i)
            scores.append(s)
            followed.append(np.append(seen, step))
            chosen.append(step)
            bars.append(s[-1] if len(s) == BEAM else -np.inf)
        lists = _lists(ids, scores)
        yield pa.RecordBatch.from_arrays(
            [batch["node"], batch["query"], *lists, _lists(followed, followed)[0], _lists(chosen, chosen)[0],
             pa.array(np.array(bars, np.float32))],
            names=["node", "query", "ids", "scores", "followed", "chosen", "bar"])


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``node``, ``ids``, ``scores``: the best nodes found for each row of ``queries`` (``node``, ``query``)."""
    adjacency = _sorted_blocks(_listed_by(graph, nodes), "node").mapInArrow(
        _adjacency, "key long, ids array<long>, vectors binary").checkpoint()
    doors = [r[0] for r in nodes.orderBy(F.xxhash64("node"), "node").select("node").limit(STEP // 2).collect()]
    beam = queries.join(graph.select("node", "ids"), "node", "left").select(
        "node", "query", F.array().cast("array<long>").alias("ids"), F.array().cast("array<float>").alias("scores"),
        F.array().cast("array<long>").alias("followed"),
        F.array_distinct(F.concat(F.array("node"), F.coalesce("ids", F.array()), F.array(*map(F.lit, doors)))).alias("chosen"),
        F.lit(float("-inf")).cast("float").alias("bar"))
    shape = ("node long, query binary, ids array<long>, scores array<float>, followed array<long>, "
             "chosen array<long>, bar float")
    for _ in range(MAX_STEPS):
        paths = beam.select("node", "query", "bar", F.explode("chosen").alias("key"))
        found = (paths.join(adjacency, "key").select("node", "query", "bar", "ids", "vectors").mapInArrow(_follow, _LIST)
                 .where(F.size("ids") > 0).groupBy("node")
                 .agg(F.collect_list("ids").alias("new_ids"), F.collect_list("scores").alias("new_scores")))
        beam = beam.drop("chosen", "bar").join(found, "node", "left").mapInArrow(_next_beam, shape).checkpoint()
        if beam.where(F.size("chosen") > 0).isEmpty():
            break
    return beam.select("node", "ids", "scores")


def _stored(vectors: pa.Array, norm: float, extra: bool, kind: type) -> pa.Array:
    """Vectors divided by the greatest norm; an extra component gives stored ones, but not queries, length one."""
    x = np.stack([v.values.to_numpy(zero_copy_only=False) for v in vectors]).astype(np.float64) / norm
    last = np.sqrt(np.maximum(0, 1 - (x ** 2).sum(axis=1))) if extra else np.zeros(len(x))
    return pa.array([row.tobytes() for row in np.column_stack([x, last]).astype(kind)], pa.binary())


def nearest(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the rows of ``vectors``; every other row is a
    candidate, the remaining queries too. Candidates are approximate, their scores exact, in double
    precision over the vectors as given; equal scores rank by smaller id. Rows
    whose vector is null, zero or holds a null or non-finite component take no
    part, nor do vectors of another length than most have, nor null ids. Ids
    should be unique; of repeated ids one row counts. Other columns are ignored.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           is_query.alias("asks"))
            .where("id is not null and vector is not null").where(usable & F.exists("vector", lambda x: x != 0)))
    empty = "query_id long, rank int, vec_id long, score double"
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == length["n"]).dropDuplicates(["id"])
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    norm = rows.agg(F.max(F.sqrt(squares))).first()[0]

    copies = Window.partitionBy("vector").orderBy("id")
    # A query needs at most k copies of any vector besides itself.
    first_copies = rows.select("id", "vector", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= k + 1)
    leaders = first_copies.where("copy = 1").select(F.col("id").alias("node"), "vector")
    members = (first_copies.join(leaders, "vector").select("node", "id", "vector")).checkpoint()
    leaders = members.where("node = id").select("node", "vector")
    nodes = leaders.select("node", F.arrow_udf(lambda v: _stored(v, norm, True, np.float16), "binary")("vector")
                           .alias("vector")).checkpoint()
    asking = rows.where("asks").join(leaders, "vector").select("id", "node", "vector").checkpoint()
    queries = asking.dropDuplicates(["node"]).select(
        "node", F.arrow_udf(lambda v: _stored(v, norm, False, np.float32), "binary")("vector").alias("query"))

    found = search(neighbour_graph(nodes), nodes, queries)
    # Half precision may misplace close ranks, so somewhat more than k are scored exactly.
    near = found.select("node", F.explode(F.slice("ids", 1, 2 * k)).alias("near"))
    pairs = (asking.withColumnRenamed("vector", "asked").join(near, "node").select("id", "asked", "near")
             .join(members.select(F.col("node").alias("near"), F.col("id").alias("vec_id"), "vector"), "near")
             .where("id != vec_id"))
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a.cast("double") * b.cast("double")),
                          F.lit(0.0), lambda s, x: s + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select(F.col("id").alias("query_id"), "vec_id", product.alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
