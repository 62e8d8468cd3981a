"""Packing: encodings, an exact round trip of the token ids, and how full the sequences are."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pumpwatch.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    pick = random.Random(2)
    words = ["river", "Straße", "ÉTÉ", "it's", "don't.", "42", "x=y;", "…", "été", "İX", "ΣΑΣ", "\x1c", "a b", "<|endoftext|>", "naïve,", "ʼn!", "日本語。"]
    texts = [None, "", " ", "\n"] + [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(80)]
    return texts + ["word " * 700, "word " * 700, "a " * 100]


def test_word_encoder_equals_the_tokenizer(tokenizer):
    plain, encoder = Tokenizer.from_file(tokenizer), packing.WordEncoder(tokenizer)
    for text in _texts():
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("I")) == expected


def test_round_trip(spark, tokenizer):
    texts, capacity = _texts(), 256
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = packing.pack(packing.pieces(docs, tokenizer, capacity=capacity, with_ids=True), capacity).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["key"]].append((r["piece"], r["start"], r["ids"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = []
        for piece, (number, start, part) in enumerate(sorted(by_doc[i])):
            assert (number, start) == (piece, piece * capacity)
            ids += part
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert len(sequences) <= 1.1 * sum(r["length"] for r in packed) / capacity + 1


@pytest.mark.parametrize("lengths", [{1: 9000}, {4096: 3}, {3000: 10, 1000: 3, 96: 5}, {2049: 500, 5: 7}, {}, "even", "short"])
def test_plan_places_every_piece_once(lengths):
    pick = random.Random(6)
    if isinstance(lengths, str):
        lengths = Counter(pick.choices(range(1, 4097), k=20_000) if lengths == "even" else (int(pick.expovariate(1 / 500)) % 4096 + 1 for _ in range(20_000)))
    plan = packing.packing_plan(dict(lengths))
    filled, numbered = Counter(), defaultdict(list)
    for r in plan.itertuples(index=False):
        numbered[r.length].append((r.first, r.until))
        for k in range((r.until - r.first) // r.each):
            filled[r.sequence + k] += r.length * r.each
    for length, n in lengths.items():
        ends = sorted(numbered[length])
        assert ends[0][0] == 0 and ends[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    assert max(filled.values(), default=0) <= 4096
    halves = sum(n for length, n in lengths.items() if length > 2048)
    least = max(halves, -(-sum(length * n for length, n in lengths.items()) // 4096))
    assert len(filled) <= 1.01 * least + 1


def test_pipeline_returns_the_token_ids(spark, tokenizer):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = {r["doc_id"]: r["ids"] for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert list(memoryview(packed[i]).cast("H")) == expected


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(docs, tokenizer)).count() == 0
