"""Holdout split, stratified folds and the cross-validated grid search.

Split and folds depend only on a row's key and a seed, never on partitioning
or row order, so a rerun on differently partitioned data gives the same model.

The grid search grows one full tree per fold (to the largest depth of the
grid) in a single level-by-level pass over all five folds, then derives every
(depth, leaf cap) candidate from those trees: a node's best split depends only
on its own rows, so a candidate is a best-first cut of the full tree. Held-out
and training rows are counted per full-tree leaf once; every candidate's AUCs
then come from those counts, grouped by the candidate's own leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.operators import tree as tree_ops
from retainlab.operators.metrics import auc_from_counts
from retainlab.session import materialize

SEED = 42
TEST_SHARE = 0.25
N_FOLDS = 5
# Depths 4..11 against leaf caps 80, 90, ..., 150: 64 candidates.
GRID_DEPTHS = list(range(4, 12))
GRID_LEAF_CAPS = list(range(80, 151, 10))


def key_hash(key_cols: list[str], seed: int, salt: str) -> Column:
    """A 64-bit hash of the key columns, the seed and a purpose tag."""
    return F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed), F.lit(salt))


def train_test_split(rows: DataFrame, key_cols: list[str], *, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a hash of the key and seed."""
    u = F.pmod(key_hash(key_cols, seed, "split"), F.lit(1_000_000))
    return rows.withColumn("split", F.when(u < int(test_share * 1_000_000), "test").otherwise("train"))


def stratified_folds(rows: DataFrame, key_cols: list[str], *, label: str = "label", seed: int = SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Adds ``fold`` so that within each label the fold sizes differ by at most one.

    Rows are sorted by label and key hash over all partitions; the i-th row of
    a label gets fold ``i mod n_folds``. A row's number is its place in its
    partition plus the label's rows in the partitions before, so no task sorts
    a whole class, and the ranges follow the data.
    """
    order = [label, "_hash", *key_cols]
    placed = materialize(
        rows.withColumn("_hash", key_hash(key_cols, seed, "fold"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    parts = placed.groupBy(label, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(label).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each label and partition.
    starts = parts.select(label, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_start"))
    return (
        placed.join(F.broadcast(starts), [label, "_part"])
        .withColumn("fold", F.pmod(F.col("_place") + F.col("_start"), F.lit(n_folds)).cast("int"))
        .select(*rows.columns, "fold")
    )


def fit(rows: DataFrame, *, max_depth: int, max_leaf_nodes: int | None = None) -> tree_ops.Tree:
    """Fit one tree on ``features``/``label`` rows (best-first when capped)."""
    full = tree_ops.grow(rows, max_depth=max_depth)
    if not full:
        return {}
    t = full[0]
    return tree_ops.best_first(t, max_leaf_nodes, max_depth) if max_leaf_nodes else t


def accuracy_of(tree: tree_ops.Tree, rows: DataFrame) -> float | None:
    """Share of rows whose predicted class equals the label."""
    pred = tree_ops.predict_column(tree, F.col("features"))
    r = rows.agg(F.avg((pred == F.col("label")).cast("double")).alias("a")).first()
    return r["a"]


def fit_report(tree: tree_ops.Tree, split_rows: DataFrame) -> DataFrame:
    """Training accuracy, holdout accuracy and their absolute gap, in one pass."""
    pred = tree_ops.predict_column(tree, F.col("features"))
    hit = (pred == F.col("label")).cast("double")
    return split_rows.agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("all_train_score"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("all_test_score"),
    ).withColumn("all_score_diff", F.abs(F.col("all_train_score") - F.col("all_test_score")))


_LEAF_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_leaf_nodes", T.IntegerType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("leaf", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)

GRID_SCHEMA = ["max_depth", "max_leaf_nodes", "mean_test_score", "std_test_score", "mean_train_score", "std_train_score", "rank_test_score"]


def grid_search_cv(
    spark: SparkSession,
    folded: DataFrame,
    *,
    depths=GRID_DEPTHS,
    leaf_caps=GRID_LEAF_CAPS,
    n_folds: int = N_FOLDS,
    with_refit: bool = False,
):
    """Mean and population std of train and test AUC per candidate, with rank.

    ``folded`` holds ``features``, ``label`` and ``fold`` and should be
    materialised: it is scanned once per tree level and once for the counts.
    With ``with_refit`` a further tree on all rows grows in the same pass and
    ``(grid, full_tree)`` is returned; any candidate is then a cut of it.
    """
    ids = F.array(*[F.lit(i) for i in range(n_folds)])
    # Each row trains the trees of the folds it is not in (and the all-rows tree).
    grow_ids = F.array(*[F.lit(i) for i in range(n_folds + (1 if with_refit else 0))])
    train = folded.withColumn("tree", F.explode(F.filter(grow_ids, lambda t: t != F.col("fold"))))
    grown = tree_ops.grow(train, max_depth=max(depths), tree_col="tree")
    refit = grown.pop(n_folds, {}) if with_refit else None
    full = grown

    # Rows counted per full-tree leaf, on both sides of every fold's tree.
    sides = folded.withColumn("tree", F.explode(ids)).withColumn(
        "side", F.when(F.col("tree") == F.col("fold"), "test").otherwise("train")
    )
    counts = (
        tree_ops.with_leaf(sides, full, "features", F.col("tree"))
        .groupBy("tree", "leaf", "side")
        .agg(
            F.sum((F.col("label") == 1).cast("long")).alias("pos"),
            F.sum((F.col("label") == 0).cast("long")).alias("neg"),
        )
    )
    # Every candidate's leaves with their training scores (model metadata).
    leaf_rows = []
    orders = {t: tree_ops.growth_order(ft) for t, ft in full.items()}
    for d in depths:
        for cap in leaf_caps:
            for t, ft in full.items():
                cut = tree_ops.best_first(ft, cap, d, orders[t])
                leaf_rows += [(d, cap, t, nid, n.score) for nid, n in cut.items() if n.feature is None]
    leaves = spark.createDataFrame(leaf_rows, _LEAF_SCHEMA)
    # A full-tree leaf falls in the one candidate leaf that is its ancestor.
    max_d = max(depths)
    anc = counts.withColumn(
        "anc", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_d)), lambda k: F.floor(F.col("leaf") / F.pow(F.lit(2.0), k)).cast("long")))
    ).where(F.col("anc") >= 1)
    joined = anc.join(leaves.withColumnRenamed("leaf", "anc"), ["tree", "anc"], "inner")
    per_score = joined.groupBy("max_depth", "max_leaf_nodes", "tree", "side", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    aucs = auc_from_counts(per_score, ["max_depth", "max_leaf_nodes", "tree", "side"], "score")
    summary = aucs.groupBy("max_depth", "max_leaf_nodes").agg(
        F.avg(F.when(F.col("side") == "test", F.col("auc"))).alias("mean_test_score"),
        F.stddev_pop(F.when(F.col("side") == "test", F.col("auc"))).alias("std_test_score"),
        F.avg(F.when(F.col("side") == "train", F.col("auc"))).alias("mean_train_score"),
        F.stddev_pop(F.when(F.col("side") == "train", F.col("auc"))).alias("std_train_score"),
    )
    # One small window over the 64 candidate rows.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("mean_test_score")))
    grid = summary.withColumn("rank_test_score", rank.cast("int")).select(*GRID_SCHEMA)
    return (grid, refit) if with_refit else grid


def top_results(grid: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best candidates by rank, then grid order."""
    return grid.orderBy("rank_test_score", "max_depth", "max_leaf_nodes").limit(n)
