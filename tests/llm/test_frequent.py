"""Top lists against a plain sort, with many equal counts."""

import random

import pytest

from retainlab.llm.frequent import most_frequent


@pytest.mark.parametrize("most", [1, 7, 50, 299, 300, 1000])
def test_equals_a_plain_sort(spark, most):
    rng = random.Random(5)
    rows = [(k, int(1 + rng.paretovariate(0.6))) for k in range(300)]
    counts = spark.createDataFrame(rows, "word long, n long").repartition(7)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:most]
    assert [tuple(r) for r in most_frequent(counts, "word", most).collect()] == want


def test_empty(spark):
    assert most_frequent(spark.createDataFrame([], "word long, n long"), "word", 5).count() == 0
