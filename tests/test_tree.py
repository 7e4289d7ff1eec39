import heapq
import random

import pytest
from pyspark.sql import functions as F

from retainlab.operators import metrics, tree as tree_ops, tuning


def _gini(n0, n1):
    n = n0 + n1
    return 0.0 if n == 0 else 1 - (n0 / n) ** 2 - (n1 / n) ** 2


def _best(X, y, idx):
    """Exhaustive best split of the rows ``idx``: (impurity, feature, threshold)."""
    best = None
    for f in range(len(X[0])):
        vals = sorted({X[i][f] for i in idx})
        for a, b in zip(vals, vals[1:]):
            t = (a + b) / 2
            left = [i for i in idx if X[i][f] <= t]
            right = [i for i in idx if X[i][f] > t]
            imp = sum(len(s) / len(idx) * _gini(sum(1 for i in s if y[i] == 0), sum(1 for i in s if y[i] == 1)) for s in (left, right))
            key = (round(imp, 12), f, t)
            if best is None or key < best:
                best = key
    return best


def brute_tree(X, y, max_depth):
    nodes = {}

    def build(idx, nid, depth):
        n0 = sum(1 for i in idx if y[i] == 0)
        n1 = len(idx) - n0
        b = _best(X, y, idx) if depth < max_depth and n0 and n1 else None
        nodes[nid] = (n0, n1, b[1] if b else None, b[2] if b else None)
        if b:
            build([i for i in idx if X[i][b[1]] <= b[2]], 2 * nid, depth + 1)
            build([i for i in idx if X[i][b[1]] > b[2]], 2 * nid + 1, depth + 1)

    build(list(range(len(y))), 1, 0)
    return nodes


def brute_best_first(X, y, max_depth, cap):
    total = len(y)
    rows = {1: list(range(total))}
    leaves, heap, out = 1, [], {}

    def consider(nid, depth):
        idx = rows[nid]
        n0 = sum(1 for i in idx if y[i] == 0)
        n1 = len(idx) - n0
        b = _best(X, y, idx) if depth < max_depth and n0 and n1 else None
        out[nid] = (n0, n1, None, None)
        if b:
            gain = round(len(idx) / total * (_gini(n0, n1) - b[0]), 12)
            heapq.heappush(heap, (-gain, nid, b))

    consider(1, 0)
    while heap and leaves < cap:
        _, nid, b = heapq.heappop(heap)
        idx = rows[nid]
        out[nid] = out[nid][:2] + (b[1], b[2])
        rows[2 * nid] = [i for i in idx if X[i][b[1]] <= b[2]]
        rows[2 * nid + 1] = [i for i in idx if X[i][b[1]] > b[2]]
        d = (nid).bit_length()
        consider(2 * nid, d)
        consider(2 * nid + 1, d)
        leaves += 1
    return out


def _as_tuples(t):
    return {nid: (n.n0, n.n1, n.feature, n.threshold) for nid, n in t.items()}


def _frame(spark, X, y, parts=4):
    return spark.createDataFrame([([float(v) for v in x], int(l)) for x, l in zip(X, y)], "features array<double>, label int").repartition(parts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grown_tree_equals_exhaustive_search(spark, seed):
    rnd = random.Random(seed)
    X = [[rnd.randint(0, 4), rnd.randint(0, 2), rnd.randint(0, 9)] for _ in range(80)]
    y = [int(rnd.random() < 0.3 + 0.1 * x[0]) for x in X]
    got = tree_ops.grow(_frame(spark, X, y), max_depth=4)[0]
    assert _as_tuples(got) == brute_tree(X, y, 4)


@pytest.mark.parametrize("seed,cap", [(4, 3), (5, 6), (6, 40)])
def test_leaf_cap_equals_best_first_growth(spark, seed, cap):
    rnd = random.Random(seed)
    X = [[rnd.randint(0, 5), rnd.randint(0, 3)] for _ in range(70)]
    y = [int(rnd.random() < 0.2 + 0.12 * x[0]) for x in X]
    full = tree_ops.grow(_frame(spark, X, y), max_depth=6)[0]
    got = tree_ops.best_first(full, cap, 6)
    assert _as_tuples(got) == brute_best_first(X, y, 6, cap)
    assert sum(1 for n in got.values() if n.feature is None) <= cap


def test_tied_splits_take_the_lower_threshold_and_auc(spark):
    X = [[float(v)] for v in range(1, 9)]
    y = [0, 0, 0, 1, 0, 1, 1, 1]
    rows = _frame(spark, X, y, parts=1)
    t = tree_ops.best_first(tree_ops.grow(rows, max_depth=3)[0], 2, 3)
    assert t[1].threshold == 3.5 and t[1].feature == 0
    scored = rows.withColumn("leaf", F.lit(0))
    scored = tree_ops.with_leaf(rows, {0: t}).withColumn(
        "score", F.when(F.col("leaf") == 2, F.lit(t[2].score)).otherwise(F.lit(t[3].score))
    ).withColumn("g", F.lit(1))
    auc = metrics.roc_auc(scored, ["g"], "score", "label").first()["auc"]
    assert auc == pytest.approx(0.875)


def test_cap_never_binds_at_shallow_depth(spark):
    rnd = random.Random(9)
    X = [[rnd.randint(0, 30), rnd.randint(0, 30)] for _ in range(200)]
    y = [rnd.randint(0, 1) for _ in X]
    full = tree_ops.grow(_frame(spark, X, y), max_depth=6)[0]
    assert _as_tuples(tree_ops.best_first(full, 80, 6)) == _as_tuples(tree_ops.best_first(full, 150, 6))


def test_predicted_class_matches_routing(spark):
    rnd = random.Random(11)
    X = [[rnd.randint(0, 5), rnd.randint(0, 5)] for _ in range(60)]
    y = [int(x[0] > 2) for x in X]
    df = _frame(spark, X, y)
    t = tree_ops.grow(df, max_depth=3)[0]
    out = tree_ops.with_leaf(df, {0: t}).withColumn("p", tree_ops.predict_column(t, F.col("features"))).collect()
    for r in out:
        assert r.p == t[r.leaf].prediction


def test_split_and_folds_ignore_partitioning(spark):
    rows = spark.range(0, 3000).select(
        F.col("id").alias("user_id"), (F.col("id") % 3 == 0).cast("int").alias("label")
    )
    a = tuning.train_test_split(rows.coalesce(1), ["user_id"]).collect()
    b = tuning.train_test_split(rows.repartition(8), ["user_id"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(1 for r in a if r.split == "test") / len(a)
    assert abs(share - 0.25) <= 0.02
    f1 = tuning.stratified_folds(rows.coalesce(1), ["user_id"]).collect()
    f8 = tuning.stratified_folds(rows.repartition(8), ["user_id"]).collect()
    assert sorted(map(tuple, f1)) == sorted(map(tuple, f8))
    for label in (0, 1):
        sizes = [sum(1 for r in f1 if r.label == label and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_fold_sizes_for_any_number_of_ranges(spark):
    rows = spark.range(0, 1003).select((F.col("id") % 400).alias("user_id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for ranges in ("1", "3", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            found.append(tuning.stratified_folds(rows, ["user_id"]).groupBy("label", "fold").count().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for counts in found:
        assert sum(r["count"] for r in counts) == 1003
        for label in (0, 1):
            sizes = [r["count"] for r in counts if r["label"] == label]
            assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_fit_report_compares_both_splits(spark):
    rows = [("train", 1.0, 0), ("train", 6.0, 1), ("train", 6.0, 0), ("train", 2.0, 0), ("test", 1.0, 1), ("test", 7.0, 1)]
    made = spark.createDataFrame([(s, [0.0, x, 0.0, 0.0, 0.0, 0.0, 0.0], y) for s, x, y in rows], "split string, features array<double>, label int")
    assert tuple(tuning.fit_report(tree_ops.BOOTSTRAP_TREE, made).first()) == (0.75, 0.5, 0.25)
    assert tuple(tuning.fit_report(tree_ops.BOOTSTRAP_TREE, made.where("split = 'train'")).first()) == (0.75, None, None)


def test_grid_search_laws(spark):
    rnd = random.Random(5)
    X = [[rnd.randint(0, 8), rnd.randint(0, 8), rnd.randint(0, 3)] for _ in range(300)]
    y = [int(rnd.random() < 0.15 + 0.08 * x[0]) for x in X]
    rows = spark.createDataFrame(
        [(i, [float(v) for v in x], l) for i, (x, l) in enumerate(zip(X, y))], "user_id long, features array<double>, label int"
    )
    folded = tuning.stratified_folds(rows, ["user_id"]).cache()
    grid = tuning.grid_search_cv(spark, folded).collect()
    assert len(grid) == 64
    for r in grid:
        assert 0 <= r.mean_test_score <= 1 and 0 <= r.mean_train_score <= 1
    shallow = {}
    for r in grid:
        if r.max_depth <= 6:
            shallow.setdefault(r.max_depth, set()).add(round(r.mean_test_score, 12))
    assert all(len(v) == 1 for v in shallow.values())
    best = min(grid, key=lambda r: (r.rank_test_score, r.max_depth, r.max_leaf_nodes))
    assert best.rank_test_score == 1
    assert best.mean_test_score == max(r.mean_test_score for r in grid)


def test_splits_that_differ_past_the_twelfth_decimal_do_not_tie(spark):
    # Two ways to part a million rows of each label; the second feature's is better by 2.4e-13.
    ways = {1: (487690, 487681), 2: (184155, 184148)}
    rows = [(0, 1, f, v, *counts) for f, (l0, l1) in ways.items() for v, counts in ((0.0, (l0, l1)), (1.0, (10**6 - l0, 10**6 - l1)))]
    best = tree_ops._best_splits(spark.createDataFrame(rows, "tree int, node long, f int, v double, n0 long, n1 long")).first()
    assert (best["f"], best["l0"]) == (2, 184155)
    same = [(0, 1, f, v, 5, 7 + int(v)) for f in (2, 1) for v in (0.0, 1.0)]
    assert tree_ops._best_splits(spark.createDataFrame(same, "tree int, node long, f int, v double, n0 long, n1 long")).first()["f"] == 1


def test_grid_aucs_equal_those_of_trees_fitted_one_by_one(spark):
    rnd = random.Random(12)
    rows = spark.createDataFrame(
        [(i, [float(rnd.randint(0, 9)), float(rnd.randint(0, 4))], int(rnd.random() < 0.5)) for i in range(240)], "user_id long, features array<double>, label int")
    folded = tuning.stratified_folds(rows, ["user_id"]).cache()
    found = tuning.grid_search_cv(spark, folded, depths=[5], leaf_caps=[9]).first()
    aucs = []
    for k in range(tuning.N_FOLDS):
        fitted = tuning.fit(folded.where(F.col("fold") != k), max_depth=5, max_leaf_nodes=9)
        scores = spark.createDataFrame([(n.node_id, n.score) for n in fitted.values()], "leaf long, score double")
        scored = tree_ops.with_leaf(folded.where(F.col("fold") == k), {0: fitted}).join(scores, "leaf").withColumn("g", F.lit(1))
        aucs.append(metrics.roc_auc(scored, ["g"], "score", "label").first()["auc"])
    assert found["mean_test_score"] == pytest.approx(sum(aucs) / len(aucs))
