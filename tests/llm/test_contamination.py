"""Benchmark passages planted in made-up documents, whole and edited."""

import random

import pytest

from retainlab.llm.contamination import find_contamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def planted(edits_in_ten):
    """40 passages of 12 to 60 words, each in a document of its own, and 40 clean documents."""
    rng = random.Random(edits_in_ten)
    items, docs = [], []
    for key in range(40):
        item = words(rng, rng.randint(12, 60))
        copy = list(item)
        for at in rng.sample(range(len(copy)), len(copy) * edits_in_ten // 10):
            copy[at] = "edited"
        items.append((key, " ".join(item)))
        docs.append((key, " ".join(words(rng, 200) + copy + words(rng, 100))))
        docs.append((100 + key, " ".join(words(rng, 300))))
    return docs, items


def test_whole_passages_are_all_found_in_place(spark):
    docs, items = planted(0)
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    texts, passages = dict(docs), dict(items)
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(k, k, 0) for k in range(40)]
    assert all(texts[r["doc_id"]][r["start"] : r["end"]] == passages[r["item_id"]] for r in found)


def test_edited_passages_are_found_and_clean_documents_left_alone(spark):
    docs, items = planted(1)
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found)
    assert len(found) >= 38


def test_several_blocks_of_passages_find_the_same(spark):
    docs, items = (spark.createDataFrame(rows, kind) for rows, kind in zip(planted(0), (DOCS, ITEMS)))
    assert sorted(find_contamination(docs, items, block=9).collect()) == sorted(find_contamination(docs, items).collect())


def test_odd_rows(spark):
    passage = "What is the capital of the largest country in the southern half"
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "é: " + passage.upper(), 0), (3, "é: " + passage.upper(), 0), (None, passage, 0)], DOCS + ", edits int")
    items = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, ""), (4, "!?")], ITEMS)
    found = sorted(map(tuple, find_contamination(docs, items).collect()), key=str)
    end = len(passage)
    assert found == [(3, 1, 0, 3, 3 + end), (3, 1, 0, 3, 3 + end), (None, 1, 0, 0, end)]
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def least_distance(passage, text):
    """Least edit distance in words of the passage to any stretch of the text."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(passage, 1):
        last, row = row, [k]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (word != other)))
    return row[-1] if not text else min(row)


@pytest.mark.parametrize("length", [10, 20, 40, 80])
def test_a_fifth_of_the_words_edited(spark, length):
    """Nine tenths at least are found of the places that the exact distance allows, however they were edited."""
    rng = random.Random(length)
    docs, items = [], []
    for key in range(150):
        item = words(rng, length)
        copy = list(item)
        for at in sorted(rng.sample(range(length), length // 5), reverse=True):
            copy[at : at + (key % 3 != 1)] = words(rng, key % 3 != 2)
        items.append((key, " ".join(item)))
        docs.append((key, " ".join(words(rng, 60) + copy + words(rng, 40))))
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()}
    exact = {(k, k): least_distance(dict(items)[k].split(), dict(docs)[k].split()) for k in range(150)}
    assert max(exact.values()) <= length // 5 and found.items() <= exact.items()
    for kind in range(3):
        assert sum(k % 3 == kind for k, _ in found) >= 45


def test_a_passage_in_a_very_long_text(spark):
    rng = random.Random(4)
    item = words(rng, 30)
    text = " ".join(words(rng, 150_000) + item + words(rng, 150_000))
    found = find_contamination(spark.createDataFrame([(1, text)], DOCS), spark.createDataFrame([(7, " ".join(item))], ITEMS)).collect()
    assert [(r["item_id"], r["edits"], text[r["start"] : r["end"]]) for r in found] == [(7, 0, " ".join(item))]
