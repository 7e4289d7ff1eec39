"""Quality counts against plain Python, and the classifier's accuracy on rows it has not seen."""

import random
import re

import numpy as np

from retainlab.llm.quality import BUCKETS, fit_quality, judge_quality

SCHEMA = "doc_id long, text string"


def plain_counts(text):
    split = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
    words, lines = split(text), text.split("\n")
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    again = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(1 for k, line in enumerate(lines) if split(line) and line in lines[:k]), len(again),
            len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_counts_match_plain_python(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "é", "東京", "#", "<x>", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\v", " ", "a b\n"]
    texts = ["", "\n", "a\na\n", "a\n", "\na"] + ["".join(rng.choices(pieces, k=rng.randint(1, 150))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for r in judge_quality(docs, fit_quality(docs, docs.selectExpr("doc_id", "0 as quality"))).collect():
        got = r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]
        assert got == plain_counts(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_the_classifier_tells_unseen_rows_apart(spark):
    rng = random.Random(6)
    good, bad = ([f"{kind}{k}" for k in range(80)] for kind in ("story", "offer"))
    text = lambda label: " ".join(rng.choices(good if label else bad, k=30) + rng.choices(good + bad, k=20))
    rows = [(k, text(k % 2)) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    judged = judge_quality(docs, fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert sum((r["quality"] > 0.5) == r["doc_id"] % 2 for r in judged) >= 190


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "x " * 30, 5), (3, "x", 5), (3, "x", 5)], SCHEMA + ", n_words int")
    labels = spark.createDataFrame([(1, 1), (None, 0), (3, None), (99, 1)], "doc_id long, quality int")
    judged = judge_quality(docs, fit_quality(docs, labels)).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["kept"]) for r in judged) == [("1", 0, False), ("2", 0, False), ("3", 1, False), ("3", 1, False), ("None", 30, False)]
    assert judge_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0


def test_a_score_does_not_depend_on_the_neighbouring_texts(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices(["calm", "river", "buy", "now", "!!!", "x"], k=k % 9)) for k in range(60)] + [None, "a", "ab"]
    rows = list(enumerate(texts))
    model = np.random.default_rng(1).standard_normal(2 * BUCKETS), 0.1
    scores = []
    for order in (rows, rows[::-1], rng.sample(rows, len(rows))):
        judged = judge_quality(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), model)
        scores.append([r["quality"] for r in judged.orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1], atol=1e-12) and np.allclose(scores[0], scores[2], atol=1e-12)
