"""Restored disguises and scores on made-up texts; the insults are mild stand-ins."""

import random

import pytest

from retainlab.llm.toxicity import Restorer, fit_letters, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string"
INSULTS = ["idiot", "moron", "stupid", "loser"]
DISGUISED = ["1d10t", "m0r0n", "st*upid", "stuuupid", "l o s e r", "l0ser"]


def texts(seed, n, insults):
    rng = random.Random(seed)
    plain = "the garden was quiet and people walked home along river after work with some bread from market".split()
    return [(k, " ".join(rng.choices(plain, k=20) + (rng.choices(insults, k=2) if k % 2 else []) + rng.choices(plain, k=10))) for k in range(n)]


@pytest.fixture(scope="module")
def fitted(spark):
    docs = spark.createDataFrame(texts(1, 400, INSULTS), SCHEMA)
    letters = fit_letters(docs)
    return letters, fit_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"), letters)


def test_disguised_words_are_restored(fitted):
    restorer = Restorer(fitted[0])
    assert [restorer.restore(w) for w in ("1d10t", "m0r0n", "st*upid", "stuuupid", "l o s e r")] == ["idiot", "moron", "stupid", "stupid", "loser"]


def test_spaced_out_sentences_keep_their_words(fitted):
    restorer = Restorer(fitted[0])
    for text in ("some moron", "loser walked home", "people walked along the river with some stupid idiot after work"):
        assert restorer.restore(" ".join(text.replace(" ", ""))) == text
    assert restorer.restore("l 0 s e r  m o r 0 n") == "loser moron"
    assert restorer.restore("m0r0n" * 20) == "moron" * 20


def test_disguised_insults_score_like_plain_ones(spark, fitted):
    letters, model = fitted
    rows = score_toxicity(spark.createDataFrame(texts(2, 200, DISGUISED), SCHEMA), model, letters).collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in rows) >= 190


def test_odd_rows(spark, fitted):
    letters, model = fitted
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, " \n", 1.0), (None, "é" * 100, 1.0), (4, "0 " * 500, 1.0), (4, "0 " * 500, 1.0)], SCHEMA + ", weight double")
    rows = score_toxicity(docs, model, letters).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
    none = docs.limit(0)
    letters = fit_letters(none)
    assert score_toxicity(none, fit_toxicity(none, none.selectExpr("doc_id", "1 as toxic"), letters), letters).count() == 0
