"""The similarity join against all pairs of small documents, and its odd rows."""

import random

import pytest

from retainlab.llm.similarity import similar_groups

SCHEMA = "doc_id long, text string"


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}


def brute_force(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    least = {}
    for k, (key, _) in enumerate(rows):
        least[root(k)] = min(key, least.get(root(k), key))
    return sorted((key, len(sets[k]), least[root(k)]) for k, (key, _) in enumerate(rows))


def near_copies(seed, n_docs=160):
    """Made-up texts: chains of edited copies, shared openings and short texts."""
    rng = random.Random(seed)
    rows, vocabulary = [], [f"w{k}" for k in range(60)]
    shared = rng.choices(vocabulary, k=30)
    for key in range(n_docs):
        if rows and rng.random() < 0.6:
            words = (rng.choice(rows)[1] or "").split()
            for _ in range(rng.randint(0, 3)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = (shared if rng.random() < 0.3 else []) + rng.choices(vocabulary, k=rng.choice([0, 1, 2, 5, 40, 90]))
        rows.append((key, " ".join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    rows = near_copies(words)
    got = similar_groups(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, words, percent)


def test_a_family_split_into_blocks_gives_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("retainlab.llm.similarity.BLOCK_SETS", 7)
    rows = near_copies(11)
    got = similar_groups(spark.createDataFrame(rows, SCHEMA), 3, 80).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 3, 80)


def test_null_empty_and_repeated_rows(spark):
    text = "one two three four five six"
    rows = [(5, text), (5, text), (3, text.upper()), (7, None), (8, ""), (9, " \n"), (None, text), (1, "one"), (2, "ONE")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA + ", n_shingles int, key string")
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == {(5, 2, 3), (3, 2, 3), (7, 0, 7), (8, 0, 8), (9, 0, 9), (None, 2, None), (1, 1, 1), (2, 1, 1)}
    assert similar_groups(docs).count() == len(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
