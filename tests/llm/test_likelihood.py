"""The language model: exact word counts, probabilities that sum to one, and better guesses than word counts alone."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from retainlab.llm import likelihood

SCHEMA = "doc_id long, text string"


def sentences(seed, n):
    """Made-up texts in which each word has few successors."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        word, words = rng.randrange(50), []
        for _ in range(rng.randint(5, 40)):
            words.append(f"{'W' if rng.random() < 0.1 else 'w'}{word}")
            word = (word * 7 + rng.randint(1, 3)) % 50
        texts.append(" ".join(words))
    return texts


def tokens(text):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.mark.parametrize("head", [1 << 17, 20])
def test_base_scores_match_plain_counts(spark, monkeypatch, head):
    monkeypatch.setattr(likelihood, "HEAD", head)
    learned, scored = sentences(1, 80) + ["", None], sentences(2, 40) + ["", None, "unseen words", "w1 " * 500]
    model = likelihood.fit_language_model(spark.createDataFrame(list(enumerate(learned)), SCHEMA))
    seen = Counter(t for text in learned for t in tokens(text))
    total = sum(seen.values())
    for r in likelihood.score_texts(spark.createDataFrame([(k, t, t) for k, t in enumerate(scored)], SCHEMA + ", kept string"), model).collect():
        found = tokens(r["kept"])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(t in seen for t in found), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in found), rel_tol=1e-9)


def test_the_model_learns_what_follows_what(spark):
    model = likelihood.fit_language_model(spark.createDataFrame(list(enumerate(sentences(3, 400))), SCHEMA))
    assert np.allclose((10.0 ** model.follows.astype(float)).sum(1), 1, atol=1e-3)
    rows = likelihood.score_texts(spark.createDataFrame(list(enumerate(sentences(4, 100))), SCHEMA), model).collect()
    assert sum(r["score"] for r in rows) > 0.7 * sum(r["base_score"] for r in rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = likelihood.fit_language_model(none)
    assert likelihood.score_texts(none, model).count() == 0
    row = likelihood.score_texts(spark.createDataFrame([(1, "a b")], SCHEMA), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)
