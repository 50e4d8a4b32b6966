"""Byte-level BPE against tiktoken, exact round trips, and packing."""

from __future__ import annotations

import os
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import packing
from tillwise.llm.byte_bpe import SPLIT_PATTERN, codec_of, decode_ids, encode_texts, read_ranks, tokenizer_from_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = tokenizer_from_ranks(RANKS)
EXPECTED = tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é日　\n\t 1'.<|>🙂"), max_size=30), max_size=4))
def test_ids_equal_tiktoken_and_decode_back(texts):
    codec = codec_of(TOKENIZER)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == EXPECTED.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_offsets_and_round_trip(spark):
    texts = ["a 🙂 é<|endoftext|>", None, "", "x " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokens = encode_texts(docs, TOKENIZER)
    starts = tokens.filter("doc_id = 0").first()["starts"]
    assert starts[0] == 0 and starts == sorted(starts) and max(starts) < len(texts[0])
    back = {r["doc_id"]: r["text"] for r in decode_ids(tokens, TOKENIZER).collect()}
    assert back == {i: text or "" for i, text in enumerate(texts)}


def test_best_fit_fills_bins():
    sizes = np.array([5, 5, 3, 7, 10, 1, 9])
    bins, offsets = packing.best_fit(sizes, 10)
    assert bins.max() + 1 == 4
    for one in set(bins):
        spans = sorted((offsets[i], sizes[i]) for i in np.flatnonzero(bins == one))
        assert [start for start, _ in spans] == np.cumsum([0, *(size for _, size in spans[:-1])]).tolist()


def test_documents_are_packed_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)  # several rounds on few rows
    texts = [None, "", *("word " * n for n in range(1, 150)), "long " * 5000, "tie", "tie"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    rows = packing.pack_documents(docs, packing.read_tokenizer()).toPandas()
    by_doc = rows.sort_values("piece").groupby("doc_id")
    for doc, pieces in by_doc:
        ids = np.array([*EXPECTED.encode_ordinary(texts[doc] or ""), 0], "<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 2048).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())
    ordered = rows.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id")["length"].cumsum()
    assert (filled - ordered["length"] == ordered["offset"]).all() and filled.max() <= 2048
    assert by_doc.ngroups == len(texts) and rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 2
    assert packing.pack_documents(docs.filter("false"), packing.read_tokenizer()).count() == 0
