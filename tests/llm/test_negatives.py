"""Hard negatives against the full table of scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.llm import negatives
from retainlab.llm.negatives import AnchorPlanes, encode_vectors, hard_negatives, random_rotation

SCHEMA = "vec_id long, label int, embedding array<long>"


def brute_force(rows, every):
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, k) for i, k, v in rows if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def clustered(seed, n, size):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, size))
    vectors = np.floor(100 * (centres[rng.integers(0, 6, n)] + 0.5 * rng.standard_normal((n, size)))).astype(int)
    vectors[n // 2] = vectors[n // 3]
    vectors[n // 4] = 0
    return [(k, int(label), v.tolist()) for k, (label, v) in enumerate(zip(rng.integers(0, 4, n), vectors))]


@pytest.mark.parametrize("size, block", [(64, 20_000), (24, 7), (100, 20_000)])
def test_rows_match_the_full_table_of_scores(spark, monkeypatch, size, block):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    rows = clustered(size, 400, size)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)


def test_intervals_hold_every_score_and_leave_pairs_out():
    vectors = np.array([v for _, _, v in clustered(3, 500, 64)])
    rotation = random_rotation(64)
    lower, upper = AnchorPlanes(vectors[:50], rotation).intervals(encode_vectors(vectors, rotation), slice(0, 50))
    scores = vectors[:50] @ vectors.T
    assert ((lower <= scores) & (scores <= upper)).all()
    assert (upper < np.sort(scores)[:, -5:-4]).mean() > 0.3


def test_nulls_other_lengths_repeats_and_empty_tables(spark):
    rows = [(0, 1, [5, 5]), (1, 1, [4, 4]), (1, 1, [4, 4]), (2, 2, [3, 3]), (2, 2, [3, 3]), (3, None, [3, 3]), (4, 2, None), (5, 2, [3, None]), (6, 2, [3, 3, 3]), (None, 2, [3, 3]), (7, 2, [])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("mine")).withColumn("id", F.lit(1))
    assert list(map(tuple, hard_negatives(table, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2, 40, 30)]
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 99).count() == 0
