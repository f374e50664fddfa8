"""SentencePiece models as transducers: text to piece ids by a shortest path, and back.

A model is compiled into three machines. The normaliser writes spaces as the
model's own space sign. The lexicon reads a piece's characters and writes its id
at a cost; a character in no piece is read at a high cost and written as bytes.
For models trained by pair merging a third machine allows a piece after another
only if merging would have left the two apart, which leaves exactly one path.
Encoding composes them with a word and takes the path of least total cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tillsight.llm.word_coder import REMEMBERED_CHARS, WordCoder
from tillsight.llm.words import text_slices

SPACE = "▁"
BYTE_COST = 1e6
#: Marks at which words may be cut, if the model allows it.
MARKS = ",.;:!?\"')(-"
#: Pairs of pieces of which a task remembers whether they stay apart; beyond that it starts afresh.
REMEMBERED_BORDERS = 200_000

_LETTER = "[a-zA-ZÀ-ÖØ-öø-ÿ]"
_NORMAL, _BYTE, _USER = 1, 6, 4
_MERGES = 2
_NEVER = (float("inf"), 0)


class PieceModel:
    """A SentencePiece model (merged pairs or unigrams) that encodes and decodes texts."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap:
            raise ValueError("models that rewrite characters are not supported; use one with identity normalisation")
        self.add_space, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.merges = proto.trainer_spec.model_type == _MERGES
        pieces = proto.pieces
        self.pieces = [p.piece for p in pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == _BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.control = {i for i, p in enumerate(pieces) if p.type not in (_NORMAL, _BYTE, _USER)}
        self.unknown = next((i for i, p in enumerate(pieces) if p.type == 2), 0)
        self.cost = {p.piece: -p.score for p in pieces if p.type in (_NORMAL, _USER)}
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type in (_NORMAL, _USER)}
        # No piece continues after a space that follows another sign, so words can be encoded one by one.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        # Line breaks stand alone if no piece contains them, and words end at marks that no piece has after a letter.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        after_letter = {b for p in self.ids for a, b in pairwise(p) if re.match(_LETTER, a)}
        marks = re.escape("".join(c for c in MARKS if c not in after_letter)) or SPACE
        self.words = re.compile("(?s).+" if inner else f"{SPACE}*{_LETTER}+(?=[{marks}])|{SPACE}*[^{SPACE}{alone}]+"
                                f"|{SPACE}+|[{alone or SPACE}]").findall
        self.apart: dict[tuple[str, str], bool] = {}
        if self.merges:
            self._grow_merge_trees()
        self.longest = max(map(len, self.ids), default=1)
        #: How long pieces get that end in these two characters.
        self.tails: dict[str, int] = {}
        for piece in self.ids:
            self.tails[piece[-2:]] = max(len(piece), self.tails.get(piece[-2:], 1))
        written = {i: bytes([b]) for b, i in self.bytes.items()} | dict.fromkeys(self.control, b"")
        self.written = [written.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)]
        self.coder = WordCoder(self.words, self._encode_words)

    def forget(self) -> None:
        """Free the memory of all words met so far."""
        self.apart.clear()
        self.coder.forget()

    def _grow_merge_trees(self) -> None:
        """Per piece, the parts along its left and right edge, each with the cost at which it was merged away."""
        self.left, self.right = {}, {}
        for piece in sorted(self.cost, key=len):
            if len(piece) == 1:
                self.left[piece] = self.right[piece] = ((piece, _NEVER),)
                continue
            for cut in range(len(piece) - 1, 0, -1):  # of equal costs the left pair was merged first
                a, b = piece[:cut], piece[cut:]
                if a in self.left and b in self.left and self._stay_apart(a, b, below=self.cost[piece]):
                    merged = self.cost[piece]
                    self.left[piece] = (*self.left[a][:-1], (a, (merged, 0)), (piece, _NEVER))
                    self.right[piece] = (*self.right[b][:-1], (b, (merged, 0)), (piece, _NEVER))
                    break
        for piece in self.ids.keys() - self.left.keys():
            del self.ids[piece]  # merging never arrives at this piece

    def _stay_apart(self, a: str, b: str, below: float = float("inf")) -> bool:
        """Whether merging the characters of ``a`` and ``b`` leaves a border between the two.

        Follows the parts on both sides of the border as they grow. The border
        falls if two of them form a piece that is due before either is merged
        away on its own side; of equal costs the leftmost pair comes first.
        With ``below``, only merges cheaper than that count.
        """
        ends, starts = self.right[a], self.left[b]
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = ends[i], starts[j]
            joined = self.cost.get(x + y)
            if joined is not None and joined < x_gone[0] and joined <= y_gone[0] and joined < below:
                return False
            if x_gone == y_gone == _NEVER:
                # The last merge of a piece joins its two whole halves.
                return below == float("inf") or joined == below
            if x_gone[0] <= y_gone[0]:
                i += 1
            else:
                j += 1

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of different words, which are visited in sorted order."""
        ids, found = self.ids, {}
        for word, path in self._only_paths(sorted(words)) if self.merges else ((w, self._cheapest_path(w)) for w in words):
            try:
                found[word] = [ids[p] for p in path]
            except KeyError:  # a character in no piece
                found[word] = list(chain.from_iterable(map(self._write, path)))
        return [found[word] for word in words]

    def _only_paths(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """For each word the path that the merge rule leaves open; all its costs are nil, so it is the cheapest.

        Only one path leads to each position, and it depends only on what comes
        before. So a word goes on from where it parts from the word before it.
        """
        ids, apart, tails = self.ids, self.apart, self.tails
        before, last = "", [""]
        for word in words:
            same = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - tails.get(word[max(0, end - 2):end], 1)), end):
                    piece = word[start:end]
                    if piece in ids:
                        left = last[start]
                        if left not in ids:  # the word's start, or a character in no piece
                            break
                        free = apart.get((left, piece))
                        if free is None:
                            free = apart[left, piece] = self._stay_apart(left, piece)
                        if free:
                            break
                else:
                    piece = word[end - 1]
                last.append(piece)
            before, path, end = word, [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            path.reverse()
            yield word, path

    def _cheapest_path(self, word: str) -> list[str]:
        """The path of least total cost, position by position."""
        n = len(word)
        cost, last = [0.0] + [float("inf")] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.ids and cost[start] + self.cost[piece] < cost[end]:
                    cost[end], last[end] = cost[start] + self.cost[piece], piece
            if cost[end - 1] + BYTE_COST < cost[end]:
                cost[end], last[end] = cost[end - 1] + BYTE_COST, word[end - 1]
        path, end = [], n
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _write(self, piece: str) -> tuple[int, ...]:
        if piece in self.ids:
            return (self.ids[piece],)
        if not self.bytes:
            return (self.unknown,)
        return tuple(self.bytes[b] for b in piece.encode("utf-8", "replace"))

    def normalise(self, text: str) -> str:
        """The text as the lexicon reads it."""
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        text = text.replace(" ", SPACE)
        return SPACE + text if self.add_space and text else text

    def encode(self, text: str) -> list[int]:
        """The piece ids of a text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The piece ids of many texts."""
        ids, count = self.encode_arrays(texts)
        return [part.tolist() for part in np.split(ids, np.cumsum(count)[:-1])] if texts else []

    def encode_arrays(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in order, and their number per text; words that texts share are encoded once."""
        if len(self.apart) > REMEMBERED_BORDERS:
            self.apart.clear()
        return self.coder.encode([self.normalise(text) for text in texts])[:2]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; control pieces write nothing, broken bytes a replacement sign."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.add_space and text.startswith(" ") else text


_models: dict[bytes, PieceModel] = {}


def _model(model: bytes) -> PieceModel:
    """The compiled model, which a worker process keeps between tasks."""
    if model not in _models:
        _models.clear()
        _models[model] = PieceModel(model)
    return _models[model]


def _coded(batches: Iterator[pa.RecordBatch], model: bytes, remembered_chars: int) -> Iterator[pa.RecordBatch]:
    """Ids and decoded text of every row; what a task remembers of its words ends with it."""
    machine = _model(model)
    machine.coder.remembered_chars = remembered_chars
    try:
        for whole in batches:
            for batch in text_slices(whole, max_bytes=remembered_chars // 6):
                missing = batch["text"].is_null()
                ids, count = machine.encode_arrays(pc.fill_null(batch["text"], "").to_pylist())
                ends = np.append(0, np.cumsum(count)).astype(np.int32)
                values = ids.tolist()
                decoded = [None if none else machine.decode(values[a:b])
                           for a, b, none in zip(ends[:-1], ends[1:], missing.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)), mask=missing),
                     pa.array(decoded, pa.string())], names=["id", "token_ids", "decoded"])
    finally:
        machine.forget()
        pa.default_memory_pool().release_unused()


def encode_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  remembered_chars: int = REMEMBERED_CHARS) -> DataFrame:
    """``id_col``, ``token_ids``, ``n_tokens`` and ``decoded`` for every document.

    ``model`` holds the bytes of a SentencePiece model file. ``decoded`` is the
    text that the ids stand for, equal to the document's own but for the model's
    normalisation (its space sign, if a text contains it, becomes a space). An
    empty text has no ids; a null text has nulls. Repeated rows stay, and other
    columns are ignored. A task remembers the ids of about ``remembered_chars``
    characters of words: fewer need less memory and more time, for the same result.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = T.StructType([source.schema["id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                         T.StructField("decoded", T.StringType())])
    coded = source.mapInArrow(lambda batches: _coded(batches, model, remembered_chars), kind)
    return coded.select(F.col("id").alias(id_col), "token_ids", F.size("token_ids").alias("n_tokens"), "decoded")
