"""SentencePiece ids against the sentencepiece library, and packing against a round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tillsight.llm import packing, pieces
from tillsight.llm.queries import tokenizer_file

TEXTS = ["The quiet river.", " two  spaces\tand tab ", "", "é漢字😀 ▁", "a" * 300, " " * 37 + "x", "x\n\ny\0z"]


def random_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choice("abcdeinorst   ,.\n é漢😀AB12") for _ in range(rng.randrange(40))) for _ in range(n)]


def test_merged_pieces_equal_the_library():
    model = tokenizer_file("piece_bpe_32k.model")
    own, library = pieces.PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = TEXTS + random_texts(3000)
    assert own.encode_all(texts) == library.encode(texts)
    assert [own.decode(own.encode(t)) for t in texts] == [t.replace("▁", " ") for t in texts]


def test_unigram_pieces_take_the_cheapest_path():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3, 1), ("ab", -4, 1), ("aba", -9, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = pieces.PieceModel(proto.SerializeToString())
    assert [model.pieces[i] for i in model.encode("abab")] == ["▁", "ab", "ab"]
    assert model.encode("?") == [1, 0]


def test_encoding_a_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None), (0, TEXTS[0], "x")],
                                 "doc_id long, text string, decoded string")
    got = pieces.encode_decode(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        assert r.decoded == (None if r.doc_id is None else TEXTS[r.doc_id].replace("▁", " "))
        assert (r.token_ids is None) == (r.doc_id is None)


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        capacity = rng.randrange(1, 40)
        sizes = np.array([rng.randrange(1, capacity + 1) for _ in range(rng.randrange(30))], np.int64)
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - size)
        bins = packing.best_fit(sizes, capacity)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert sorted(capacity - sizes[b].sum() for b in bins) == sorted(rooms)


def test_packed_rows_hold_every_token_once(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("the cat ") for _ in range(rng.randrange(600))) for _ in range(60)] + ["", None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    parts = {}
    for r in packing.pack_tokens(docs, ranks, row_tokens=64, end_token=50256, pad_token=9).collect():
        ids, position = np.frombuffer(r.token_ids, "<i4"), np.frombuffer(r.position_ids, "<i4")
        assert len(ids) == len(position) == 64 and (ids[r.cu_seqlens[-1]:] == 9).all()
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert position[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, {})[offset] = ids[a:b].tolist()
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        joined = [t for _, part in sorted(parts[i].items()) for t in part]
        assert joined == reference.encode(text or "", add_special_tokens=False).ids + [50256]
    assert packing.pack_tokens(docs.limit(0), ranks).count() == 0
