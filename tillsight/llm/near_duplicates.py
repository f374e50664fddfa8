"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each text is a set of weighted word shingles. In a ProbMinHash signature every
shingle sends arrivals of a Poisson process, at a rate equal to its weight, to
random registers; a register keeps the shingle that arrives first. Two texts
agree in a register with a probability equal to their probability Jaccard
similarity, so texts that agree in a whole band of registers become candidates.
Candidates are then compared exactly. Both steps give every different shingle
the same weight, however often it occurs: then the probability is the share of shingles in common.

Copies never meet pairwise: equal texts are one node, and within a bucket each
node is first compared with one hub only. What the hubs leave unlinked is
compared block by block with all texts that buckets connect it with, so no link
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.small import join_small
from tillsight.llm.graphs import components
from tillsight.llm.skew import join_keys
from tillsight.llm.words import Words, mix, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 6
#: Texts compared with as many others at once.
BLOCK_NODES = 256

_SET_BITS = np.uint64(40)


def prob_min_hash(element: np.ndarray, weight: np.ndarray, owner: np.ndarray, n_sets: int,
                  registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``n_sets`` weighted sets, one row of ``registers`` elements each.

    All elements take one arrival per turn. An element leaves as soon as its
    latest arrival comes after every register of its set has been filled by an
    earlier one, which is after a turn or two for most. Empty sets keep zeros.
    """
    soonest = np.full(n_sets * registers, np.inf)
    holder = np.zeros(n_sets * registers, np.uint64)
    time = np.zeros(len(element))
    seed = element.copy()
    while len(element):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((seed >> np.uint64(11)).astype(float) * -2.0 ** -53) / weight
        register = owner * registers + (mix(seed ^ np.uint64(0x5851F42D4C957F2D))
                                        % np.uint64(registers)).astype(np.int64)
        np.minimum.at(soonest, register, time)
        first = soonest[register] == time
        holder[register[first]] = element[first]
        live = np.flatnonzero(np.bincount(owner, minlength=n_sets))
        latest = np.zeros(n_sets)
        latest[live] = soonest.reshape(n_sets, registers)[live].max(axis=1)
        stay = time < latest[owner]
        element, weight, owner, time, seed = (x[stay] for x in (element, weight, owner, time, seed))
    return holder.reshape(n_sets, registers)


def different_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle once per text, and the texts they are from."""
    shingle, text = words.shingles(k)
    key = np.unique((text.astype(np.uint64) << _SET_BITS) | (shingle >> (np.uint64(64) - _SET_BITS)))
    return key & ((np.uint64(1) << _SET_BITS) - np.uint64(1)), (key >> _SET_BITS).astype(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], k: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    band_seed = mix(np.arange(1, bands + 1, dtype=np.uint64))
    place = mix(np.arange(101, 101 + rows, dtype=np.uint64)) | np.uint64(1)
    for whole in batches:
        for batch in text_slices(whole):
            n = len(batch)
            element, owner = different_shingles(Words.of(batch["text"]), k)
            signature = prob_min_hash(element, np.ones(len(element)), owner, n, bands * rows).reshape(n, bands, rows)
            keys = mix((mix(signature) * place).sum(axis=2) + band_seed)
            filled = np.bincount(owner, minlength=n)
            ends = np.append(0, np.cumsum(filled)).astype(np.int32)
            band_ends = np.append(0, np.cumsum(np.where(filled > 0, bands, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["digest"],
                pa.ListArray.from_arrays(band_ends, pa.array(keys[filled > 0].ravel().view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array((element & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                                                        .view(np.int32)))],
                names=["id", "digest", "bands", "shingles"])
    pa.default_memory_pool().release_unused()  # the worker process lives on


def _verified(pairs: DataFrame, shingles: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = shingles.join(used, "node").checkpoint()
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .where(shared >= min_similarity * (F.size("sa") + F.size("sb") - shared) - 1e-9)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = MIN_SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """The duplicate class of every row: ``id_col``, ``class_id``, ``class_size``, ``keep``, ``digest``.

    Two rows are linked when their sets of ``shingle_words``-word shingles
    (lower case, split at white space) have a Jaccard similarity of at least
    ``min_similarity``; classes are the connected groups of links. ``class_id``
    is the smallest id of the class and ``keep`` marks one row of each class,
    that with the smallest id (one of them, if ids repeat).

    A text without words, null included, is a class of its own. A text shorter
    than a shingle is one shingle. Null ids count as larger than all others.
    Other columns are ignored. ``digest`` is the MD5 of the text, which tells rows with
    the same id apart. With the default bands a pair at the limit is
    missed once in 10,000 times, and closer pairs less often.
    """
    nodes = _linked_rows(docs, id_col, text_col, min_similarity, shingle_words, bands, band_rows).checkpoint()
    sizes = nodes.groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull().alias("n"), F.col("id"), F.col("row"))).alias("first"),
        F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("class_size"))
    return join_keys(nodes, sizes, "class").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("keep"), "digest")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each class, in the columns of the input (see :func:`near_duplicates`).

    Documents are found again by id and text, so it does not matter how their table is split when it is read.
    """
    key = lambda row_id, digest: F.struct(row_id.alias("id"), digest.alias("digest")).alias("key")
    keys = near_duplicates(docs, id_col, text_col, **options).groupBy(key(F.col(id_col), F.col("digest"))).agg(
        F.count_if("keep").alias("kept"), F.count(F.lit(1)).alias("n")).where("kept < n").checkpoint()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("page"), key(docs[id_col], F.md5(docs[text_col])))
    left = join_small(rows, keys.select("key"), "key", "left_anti")
    repeated = keys.where("kept > 0").select("key")
    if not repeated.isEmpty():  # of rows with the same id and text, one stays
        left = left.unionByName(join_small(rows, repeated, "key", "left_semi").dropDuplicates(["key"]))
    return left.select(*[F.col("page")[c].alias(c) for c in docs.columns])


def _linked_rows(docs, id_col, text_col, min_similarity, k, bands, band_rows) -> DataFrame:
    """One row per document: id, digest, row and the smallest row number of its class."""
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.md5(docs[text_col]).alias("digest"))
    kind = T.StructType([source.schema["id"], T.StructField("digest", T.StringType()),
                         T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("shingles", T.ArrayType(T.IntegerType()))])
    # Row numbers are stored with the sketches: numbered anew, rows could come in another order.
    sketch = source.mapInArrow(lambda batches: _sketches(batches, k, bands, band_rows), kind).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()

    has_words = F.size("bands") > 0
    first = sketch.where(has_words).groupBy("digest").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("n"))
    node_of = join_keys(sketch.where(has_words).select("row", "digest"), first.checkpoint(), "digest").select("row", "node")
    node_of = node_of.checkpoint()

    banded = (sketch.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
              .join(node_of.where("row = node").select("node"), "node"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = banded.join(shared, "band").checkpoint()
    sets = sketch.select(F.col("row").alias("node"), "shingles")

    # The text that others were derived from sits in the largest buckets: it is the best hub.
    weight = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = buckets.join(weight, "node").groupBy("band").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub"))
    stars = (buckets.join(hubs, "band").where("node != hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    stars = stars.checkpoint()
    found = components(_verified(stars, sets, min_similarity).checkpoint())

    found = components(found.union(_links_in_families(components(stars), found, sets, min_similarity)).toDF("a", "b").checkpoint())
    copies = node_of.groupBy("node").agg(F.count(F.lit(1)).alias("n")).join(found, "node", "left").select(
        "node", "n", F.coalesce("component", "node").alias("class")).checkpoint()
    placed = join_keys(node_of.select("row", "node"), copies, "node").select("row", "class")
    return sketch.select("id", "digest", "row").join(placed, "row", "left").withColumn("class", F.coalesce("class", "row"))


def _links_in_families(families: DataFrame, found: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Links that the hubs missed: pairs (a, b) of different classes within a family.

    A family holds all nodes that buckets connect. The nodes outside its largest
    class are compared with all its nodes. Both sides are cut into blocks of about
    ``BLOCK_NODES``; a task compares two blocks at a time and returns one link per
    node and class at most, so a large family costs no more rows than it has
    nodes and blocks.
    """
    members = families.join(found.withColumnRenamed("component", "class"), "node", "left").select(
        "node", F.col("component").alias("family"), F.coalesce("class", "node").alias("class"))
    blocks = lambda n: F.ceil(n / BLOCK_NODES).cast("int")
    split = (members.groupBy("family", "class").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("family").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("all"),
                                    F.count(F.lit(1)).alias("classes"))
             .where("classes > 1")
             .select("family", F.col("main.class").alias("main"), blocks(F.col("all")).alias("blocks"),
                     blocks(F.col("all") - F.col("main.n")).alias("outer_blocks")))
    members = members.join(split, "family").join(sets, "node").checkpoint()
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = (members.where("class != main")
             .select("family", own("outer_blocks").alias("i"), others("blocks").alias("j"), F.lit(True).alias("outer"),
                     "node", "class", "shingles")
             .union(members.select("family", others("outer_blocks").alias("i"), own("blocks").alias("j"),
                                   F.lit(False), "node", "class", "shingles")))
    return sides.groupBy("family", "i", "j").applyInArrow(
        lambda block: _similar(block, min_similarity), "a long, b long")


def _similar(block: pa.Table, min_similarity: float) -> pa.Table:
    """Links between the outer nodes of a block and its other nodes, one per outer node and class."""
    outer = block["outer"].to_numpy()
    node, group = block["node"].to_numpy(), block["class"].to_numpy()
    shingles = block["shingles"].combine_chunks()
    size = np.diff(shingles.offsets.to_numpy())
    value, owner = shingles.flatten().to_numpy(), np.repeat(np.arange(len(node)), size)
    _, value = np.unique(value, return_inverse=True)
    # Only a shingle that both sides have adds to what two texts share.
    both = (np.bincount(value, outer[owner]) > 0) & (np.bincount(value, ~outer[owner]) > 0)
    column = np.cumsum(both) - 1
    kept = both[value]
    value, owner = column[value[kept]], owner[kept]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    left, right = np.flatnonzero(outer), np.flatnonzero(~outer)
    place = np.zeros(len(node), np.int64)
    place[left], place[right] = np.arange(len(left)), np.arange(len(right))
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(both.sum()), 4096):
        at, end = np.searchsorted(value, (start, start + 4096))
        parts = []
        for side, n in ((True, len(left)), (False, len(right))):
            mine = outer[owner[at:end]] == side
            part = np.zeros((n, 4096), np.float32)
            part[place[owner[at:end][mine]], value[at:end][mine] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    union = size[left][:, None] + size[right][None, :] - shared
    alike = (shared >= min_similarity * union - 1e-6) & (group[left][:, None] != group[right][None, :])
    i, j = np.nonzero(alike)
    _, first = np.unique(np.stack([i, group[right][j]]), axis=1, return_index=True)
    a, b = node[left][i[first]], node[right][j[first]]
    return pa.table({"a": np.minimum(a, b).astype(np.int64), "b": np.maximum(a, b).astype(np.int64)})
