import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.llm import packing


@pytest.fixture
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_patterns_hold_the_whole_histogram():
    for seed in range(50):
        rng = random.Random(seed)
        counts = {rng.randint(1, 64): rng.randint(1, 300) for _ in range(rng.randint(0, 30))}
        held = {}
        for number, pattern in packing.pack_histogram(counts, 64):
            assert number > 0 and sum(pattern) <= 64
            for length in pattern:
                held[length] = held.get(length, 0) + number
        assert held == counts


def test_pieces_hold_all_ids_and_fill_sequences(odd_documents, tokenizers):
    docs = odd_documents.unionByName(odd_documents.sparkSession.createDataFrame([(-1, "x<|endoftext|> y  \n z")], "doc_id long, text string"), allowMissingColumns=True)
    packed = packing.pack_documents(docs, f"{tokenizers}/byte_bpe_50k.tiktoken", most=256, with_ids=True)
    rows = packed.collect()
    plain = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    for r in docs.collect():
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[r["doc_id"]])), "<u4").tolist()
        assert ids == plain.encode(r["text"] or "", add_special_tokens=False).ids + [0]
    for place in places.values():
        ends = [0]
        for offset, length in sorted(place):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert {len(r["ids"]) for r in packing.sequences(packed, 256).collect()} == {1024}


def test_long_white_space_is_tokenized_whole(spark, tokenizers):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 300_000, "c " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    got = {r["doc_id"]: r["doc_tokens"] for r in packing.pack_documents(docs, f"{tokenizers}/byte_bpe_50k.tiktoken").collect()}
    assert got == {i: len(plain.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_no_documents(odd_documents, tokenizers):
    assert packing.pack_documents(odd_documents.limit(0), f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0
