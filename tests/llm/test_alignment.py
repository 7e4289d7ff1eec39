"""Token correspondences against a plain walk over both tokenizers' byte ranges."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from retainlab.llm import alignment
from retainlab.llm.bpe import default_tokenizer

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
TEXTS = [
    None, "", " ", "a b  c\n\nd", "<s> x </s> <|endoftext|>", "ﬁ ligature ①", "日本語 🙂 ok", "▁ under", "word " * 3000, "the cat the cat", "the cat sat",
    "\x00\x01 a", "é é", "\n", "<0x41> a", "unbelievably tokenised", "the cat sat",
]


def byte_ranges(ids, size):
    ranges, at = [], 0
    for i in ids:
        ranges.append((at, at + size(i), i))
        at += size(i)
    return ranges


def brute_force(texts):
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer().replace("byte_bpe_50k.json", "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        b = second.encode(text or "")
        if not text or b"".join(map(piece, b)) != f" {text}".encode():
            docs.append(([], [], []))
            continue
        ranges = byte_ranges(first.encode(f" {text}", add_special_tokens=False).ids, lambda i: len(first.id_to_token(i))), byte_ranges(b, lambda i: len(piece(i)))
        links, at = [], 0
        for start, end, i in ranges[0]:
            while ranges[1][at][1] <= start:
                at += 1
            links += [(i, j) for s, _, j in ranges[1][at : at + end - start] if s < end]
        docs.append((*ranges, links))
        counts.update(set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    out = []
    for a, b, links in docs:
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        inside = lambda x, low, high: ",".join(str(i) for _, e, i in x if low < e <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends))
        out.append((len(a), len(b), len(ends), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("block_pairs", [2_000_000, 40])
def test_counts_match_a_plain_walk(spark, monkeypatch, block_pairs):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block_pairs)
    rng = random.Random(5)
    texts = [t for t in TEXTS if t != "word " * 3000] + ["".join(rng.choices(["the ", "cat", "s ", " ", "über", "\n", "x1", "?!", "日"], k=rng.randint(1, 60))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in alignment.align_tokens(rows).collect()}
    assert [found[k] for k in range(len(texts))] == brute_force(texts)


def test_long_text_null_keys_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 30_000, 1, "x"), (7, None, 2, "x"), (7, "word", 3, "x"), (7, "word", 3, "x")], "doc_id long, text string, n_a int, part string")
    rows = sorted((str(r["doc_id"]), r["n_a"], r["n_links"], r["count_sum"]) for r in alignment.align_tokens(docs).collect())
    assert rows[:3] == [("7", 0, 0, 0), ("7", 1, 1, 3), ("7", 1, 1, 3)]
    assert rows[3][0] == "None" and rows[3][1] == 30_001
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_merged_runs_hold_each_pair_once():
    import numpy as np

    runs = [(np.array(p, np.int64), np.array(n, np.int64)) for p, n in (([1, 4, 9], [2, 1, 1]), ([], []), ([4, 9, 12], [5, 1, 7]))]
    pairs, totals = alignment.merge_runs(runs)
    assert pairs.tolist() == [1, 4, 9, 12] and totals.tolist() == [2, 6, 2, 7]
