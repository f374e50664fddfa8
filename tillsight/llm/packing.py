"""Token ids packed into rows of equal length, as a training loop reads them.

Documents are put into rows by best fit, longest first: each goes where it
leaves the least room. A segment tree over the amounts of room finds that row in
a few steps. Longer documents are split into whole rows and a rest; no token is
lost and none is cut from its document's order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

ROW_TOKENS = 2048
#: Tokens a task holds before it packs them; larger sets fill rows a little better.
SET_TOKENS = 4_000_000
#: How the byte-level vocabularies split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, each of at most ``capacity`` in total, by best fit in decreasing order.

    Leaf ``r`` of the tree counts the bins with room ``r``; the best bin for an
    item is the first non-empty leaf from its size on.
    """
    width = 1 << capacity.bit_length()
    tree = [0] * (2 * width)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []

    def change(room: int, by: int) -> None:
        node = room + width
        while node:
            tree[node] += by
            node >>= 1

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = size + width
        while node > 1 and not tree[node]:
            # Climb to the next subtree on the right; the root means that no bin has the room.
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else 0
        if node > 1:
            while node < width:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - width
            bin_ = with_room[room].pop()
            change(room, -1)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(item)
        with_room[room - size].append(bin_)
        change(room - size, 1)
    return bins


def _pack(ids: list, tokens: list[np.ndarray], length: int, pad: int, id_type: pa.DataType) -> pa.RecordBatch:
    """The rows that hold these documents."""
    pieces = [(doc, at) for doc, t in enumerate(tokens) for at in range(0, len(t), length)]
    sizes = np.array([min(length, len(tokens[doc]) - at) for doc, at in pieces], np.int64)
    rows = {name: [] for name in ("token_ids", "position_ids", "cu_seqlens", "ids", "offsets")}
    for row in best_fit(sizes, length):
        matrix, position, ends = np.full(length, pad, "<i4"), np.zeros(length, "<i4"), [0]
        for piece in row:
            doc, at = pieces[piece]
            start, end = ends[-1], ends[-1] + int(sizes[piece])
            matrix[start:end] = tokens[doc][at:at + end - start]
            position[start:end] = np.arange(end - start)
            ends.append(end)
        for name, value in (("token_ids", matrix.tobytes()), ("position_ids", position.tobytes()), ("cu_seqlens", ends),
                            ("ids", [ids[pieces[p][0]] for p in row]), ("offsets", [pieces[p][1] for p in row])):
            rows[name].append(value)
    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], names=list(rows))


def pack_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                row_tokens: int = ROW_TOKENS, end_token: int | None = None, pad_token: int = 0) -> DataFrame:
    """All documents as rows of ``row_tokens`` token ids.

    ``ranks`` holds the bytes of a rank file of a byte-level vocabulary;
    ``end_token``, if given, closes every document. Columns:

    * ``token_ids``: little-endian 32-bit ids, ``row_tokens`` of them, the end filled with ``pad_token``;
    * ``position_ids``: in the same form, counted from 0 again at the start of each segment;
    * ``cu_seqlens``: where segments start and end, from 0 to the number of tokens that are no padding;
    * ``<id_col>s``: the document of each segment;
    * ``offsets``: how many tokens of its document come before the segment.

    Concatenating a document's segments by offset gives its tokens. Texts that
    are null or empty have none and appear in no row, unless there is an
    ``end_token``. Repeated rows are packed each time. Each task packs what it
    reads, so nothing is shuffled; it leaves a few rows partly filled.
    """
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        closing = np.array([] if end_token is None else [end_token], np.uint32)
        ids, tokens, held, kind = [], [], 0, None
        for batch in batches:
            kind = batch["id"].type
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                found = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), closing)
                ids.append(key)
                tokens.append(found)
                held += len(found)
                if held >= SET_TOKENS:
                    yield _pack(ids, tokens, row_tokens, pad_token, kind)
                    ids, tokens, held = [], [], 0
        if held:
            yield _pack(ids, tokens, row_tokens, pad_token, kind)

    row = (StructType().add("token_ids", BinaryType()).add("position_ids", BinaryType())
           .add("cu_seqlens", ArrayType(IntegerType())).add("ids", ArrayType(id_type))
           .add("offsets", ArrayType(IntegerType())))
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, row)
    return packed.withColumnRenamed("ids", f"{id_col}s")
