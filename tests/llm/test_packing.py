"""Packed sequences: whole, without gaps, and few."""

import random
import zlib
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

from retainlab.llm.bpe import default_tokenizer
from retainlab.llm.packing import END_OF_TEXT, pack_texts, packed_sequences, plan_sequences
from retainlab.llm.token_blocks import BlockEncoder


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_block_ids_match_the_library(library):
    rng = random.Random(3)
    parts = ["'s", "'", "re", "'ll", "x", "Z", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "1", "٣", "é", "日本", "!", "😀", "<|endoftext|>", "\r\n", "d", "́", "_", "½", "　", "﻿"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    with open(default_tokenizer(), encoding="utf-8") as file:
        found = BlockEncoder(file.read()).encode(texts)
    for k, x in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert found.ids[found.first[k] : found.first[k + 1]].tolist() == x.ids


@pytest.mark.parametrize("n, lengths", [(60_000, range(1, 2049)), (30_000, range(600, 1300)), (500, range(1, 2000)), (5, [2048, 1])])
def test_plan_holds_all_pieces_in_few_sequences(n, lengths):
    waiting = Counter(random.Random(n).choices(lengths, k=n))
    plan, held = plan_sequences(waiting), Counter()
    for configuration, times in plan:
        assert sum(length * k for length, k in configuration) <= 2048
        held.update({length: k * times for length, k in configuration})
    assert held == waiting
    # No plan can do with fewer than the pieces' length asks for, or than there are pieces over half a sequence.
    least = max(-(-sum(length * k for length, k in waiting.items()) // 2048), sum(k for length, k in waiting.items() if length > 1024))
    assert sum(times for _, times in plan) <= 1.01 * least + 2 or min(lengths) > 500


def test_plan_finds_what_fits_exactly():
    assert sum(times for _, times in plan_sequences({700: 3000, 648: 3000, 1024: 1000})) <= 2500 + 5


def test_packed_sequences_hold_every_document_once(spark, library):
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|>"] + [" ".join(rng.choices(["alpha", "Beta", "gamma,", "日本"], k=rng.choice([1, 30, 400, 3000]))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' as place", "1 as n")
    packed = pack_texts(docs.repartition(3), capacity=512).checkpoint()
    rows = packed.collect()
    by_document = {k: b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])) for k in range(len(texts))}
    for k, text in enumerate(texts):
        assert array("I", by_document[k]).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
    assert all(r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) and r["length"] <= 512 for r in rows)
    assert all(r["length"] == 512 for r in rows if r["piece"] > 0)
    sequences = {r["sequence_id"]: (r["length"], bytes(r["ids"])) for r in packed_sequences(packed).collect()}
    for r in rows:
        assert sequences[r["sequence_id"]][1][4 * r["offset"] :][: 4 * r["length"]] == bytes(r["ids"])
    assert all(len(ids) == 4 * length <= 2048 for length, ids in sequences.values())
    assert len(sequences) <= sum(len(x) for x in by_document.values()) / 2048 + 3


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r["offset"] for r in pack_texts(docs).collect()) == [0, 2, 4]
    assert pack_texts(docs.limit(0)).count() == 0
