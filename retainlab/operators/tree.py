"""Binary classification trees grown with DataFrame histograms.

A tree is grown level by level. Every training row carries its current node
as a column; a level looks up that node's split in a small broadcast table and
moves the row to one of the children, so the work per row does not depend on
how many splits a tree has. The rows are exploded into (tree, node, feature,
value) class counts, and an ordered window over each (tree, node, feature)
turns the counts into running sums, so every midpoint between consecutive
distinct values is scored at once.
Only the best split of each node reaches the driver, which therefore holds
the model (at most 2^(depth+1) nodes per tree) and never the rows.

Several trees (for example one per cross-validation fold) grow in the same
pass: ``tree`` is simply part of every grouping key.

Split choice: the lowest row-weighted Gini impurity of the two children,
ties to the earlier feature, then the lower threshold. Impurities are
fractions of row counts and are compared exactly. A node splits while
it is above the depth limit, holds both labels and has a feature with two
distinct values, even when the best split gains nothing. Node ids follow
heap numbering: root 1, children ``2i`` (``value <= threshold``) and ``2i+1``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.schemas import FEATURES
from retainlab.session import materialize

# Impurities are written out by long division, so many digits at a time. Two
# different ones of a node with n rows differ within 4 log10(n) digits: enough
# for ten billion rows.
DIGITS, DIVISIONS = 12, 4
# After so many levels the moved rows are written out instead of moved again.
CARRIED_LEVELS = 4

NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n0", T.LongType()),
        T.StructField("n1", T.LongType()),
        T.StructField("gini", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class Node:
    node_id: int
    n0: int
    n1: int
    feature: int | None = None  # index into the feature list; None at a leaf
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def n(self) -> int:
        return self.n0 + self.n1

    @property
    def gini(self) -> float:
        if self.n == 0:
            return 0.0
        p0, p1 = self.n0 / self.n, self.n1 / self.n
        return 1.0 - p0 * p0 - p1 * p1

    @property
    def prediction(self) -> int:
        return 1 if self.n1 > self.n0 else 0

    @property
    def score(self) -> float:
        """The share of label 1 among the node's training rows."""
        return self.n1 / self.n if self.n else 0.0

    def as_leaf(self) -> "Node":
        return replace(self, feature=None, threshold=None)


Tree = dict[int, Node]  # node_id -> node


def fixed_tree(feature: str, threshold: float, left: int, right: int, features=FEATURES) -> Tree:
    """A one-split tree given by hand (class counts chosen to give the two predictions)."""
    return {
        1: Node(1, 1, 1, features.index(feature), float(threshold)),
        2: Node(2, 1 - left, left),
        3: Node(3, 1 - right, right),
    }


# The hand-made tree that stands in before any model is trained: a player
# who was active on at least five of the first seven days is predicted to return.
BOOTSTRAP_TREE = fixed_tree("load_days", 4.5, 0, 1)


def split_table(spark: SparkSession, trees: dict[int, Tree], only: set[tuple[int, int]] | None = None) -> DataFrame:
    """The splits of some trees, or those of the nodes in ``only``: tree, node,
    feature (1-based) and threshold, and whether each child can split further.

    Model metadata: at most 2^depth rows per tree.
    """
    can_split = lambda n: bool(n and n.n0 and n.n1)
    rows = [
        (t, n.node_id, n.feature + 1, float(n.threshold), can_split(tree.get(2 * n.node_id)), can_split(tree.get(2 * n.node_id + 1)))
        for t, tree in trees.items()
        for n in tree.values()
        if n.feature is not None and (only is None or (t, n.node_id) in only)
    ]
    return spark.createDataFrame(rows, "tree int, node long, split_feature int, split_threshold double, left_open boolean, right_open boolean")


def _goes_right(features: str) -> Column:
    return F.element_at(features, F.col("split_feature")) > F.col("split_threshold")


def _next_level(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Rows of the split nodes, each moved to its child; rows of children that can't split are dropped."""
    right = _goes_right("x")
    return (
        rows.join(F.broadcast(splits), ["tree", "node"], "inner")
        .where(F.when(right, F.col("right_open")).otherwise(F.col("left_open")))
        .select("tree", (F.col("node") * 2 + right.cast("long")).alias("node"), "x", "y")
    )


def _max_depth(trees: dict[int, Tree]) -> int:
    return max((n.depth for t in trees.values() for n in t.values()), default=0)


def with_leaf(df: DataFrame, trees: dict[int, Tree], features: str = "features", tree_id: Column | None = None, out: str = "leaf") -> DataFrame:
    """Adds the id of the leaf each row reaches in its tree.

    Each level is one lookup in the broadcast table of splits.
    """
    rows = df.withColumn("_tree", (tree_id if tree_id is not None else F.lit(0)).cast("int")).withColumn(out, F.lit(1).cast("long"))
    splits = F.broadcast(split_table(df.sparkSession, trees).select(F.col("tree").alias("_tree"), F.col("node").alias(out), "split_feature", "split_threshold"))
    for _ in range(_max_depth(trees)):
        moved = F.when(F.col("split_feature").isNotNull(), F.col(out) * 2 + _goes_right(features).cast("long")).otherwise(F.col(out))
        rows = rows.join(splits, ["_tree", out], "left").select(*df.columns, "_tree", moved.alias(out))
    return rows.select(*df.columns, out)


def leaf_bounds(tree: Tree, node_id: int, n_features: int) -> tuple[list[float | None], list[float | None]]:
    """The tightest bounds on each feature that the path to a node sets: above the lower, up to the upper one."""
    lower: list[float | None] = [None] * n_features
    upper: list[float | None] = [None] * n_features
    while node_id > 1:
        parent = tree[node_id // 2]
        f, t = parent.feature, parent.threshold
        if node_id % 2:
            lower[f] = t if lower[f] is None else max(lower[f], t)
        else:
            upper[f] = t if upper[f] is None else min(upper[f], t)
        node_id //= 2
    return lower, upper


def predict_column(tree: Tree, features: Column) -> Column:
    """Predicted class of ``tree`` for an array of features, as a nested CASE.

    The expression is built from the node table, so it runs as generated
    code with no Python call per row.
    """

    def expr(nid: int) -> Column:
        node = tree[nid]
        if node.feature is None:
            return F.lit(node.prediction)
        x = F.element_at(features, node.feature + 1)
        return F.when(x <= F.lit(node.threshold), expr(2 * nid)).otherwise(expr(2 * nid + 1))

    return expr(1)


def _best_splits(hist: DataFrame) -> DataFrame:
    """Per (tree, node) with a candidate: the best split and its left-side counts.

    Running class sums over the distinct values of each (tree, node, feature)
    score every midpoint; ``min`` over (digits of the impurity, feature, threshold) picks the
    best with the tie rules, as a mergeable aggregate.
    """
    part = Window.partitionBy("tree", "node", "f")
    run = part.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (
        hist.withColumn("l0", F.sum("n0").over(run))
        .withColumn("l1", F.sum("n1").over(run))
        .withColumn("nxt", F.lead("v").over(part.orderBy("v")))
        .withColumn("t0", F.sum("n0").over(part))
        .withColumn("t1", F.sum("n1").over(part))
    )
    # Gini impurity of the children, times half the node's rows: l0 l1 / l + r0 r1 / r.
    l0, l1, t0, t1 = (F.col(c).cast("decimal(38,0)") for c in ("l0", "l1", "t0", "t1"))
    r0, r1 = t0 - l0, t1 - l1
    whole = (h.where(F.col("nxt").isNotNull())
             .withColumn("rest", l0 * l1 * (r0 + r1) + r0 * r1 * (l0 + l1))
             .withColumn("by", (l0 + l1) * (r0 + r1)))
    digits = []
    for k in range(DIVISIONS + 1):
        digits.append(f"digits{k}")
        whole = whole.withColumn(digits[-1], F.expr("rest div by")).withColumn("rest", F.expr(f"(rest % by) * {10**DIGITS}"))
    cand = whole.select(
        "tree",
        "node",
        F.struct(*digits, "f", ((F.col("v") + F.col("nxt")) / 2.0).alias("threshold"), "l0", "l1").alias("s"),
    )
    return cand.groupBy("tree", "node").agg(F.min("s").alias("s")).select("tree", "node", "s.f", "s.threshold", "s.l0", "s.l1")


def grow(
    data: DataFrame,
    *,
    max_depth: int,
    features_col: str = "features",
    label_col: str = "label",
    tree_col: str | None = None,
) -> dict[int, Tree]:
    """Grow the full depth-limited tree of every ``tree_col`` value (0 if none).

    Each level scans only the rows of nodes that can still split (both labels
    present); a child's class counts come from its parent's chosen split, so
    the level at the depth limit is never scanned. ``data`` should be
    materialised by the caller: it is scanned once per level.
    """
    tid = F.col(tree_col).cast("int") if tree_col else F.lit(0)
    base = data.select(tid.alias("tree"), F.col(features_col).alias("x"), F.col(label_col).cast("int").alias("y"))
    roots = base.groupBy("tree").agg(
        F.sum((F.col("y") == 0).cast("long")).alias("n0"), F.sum((F.col("y") == 1).cast("long")).alias("n1")
    ).collect()
    trees: dict[int, Tree] = {int(r["tree"]): {1: Node(1, int(r["n0"]), int(r["n1"]))} for r in roots}
    frontier = {(t, 1) for t, tr in trees.items() if tr[1].n0 and tr[1].n1}
    rows = base.where(F.col("tree").isin([t for t, _ in frontier])).select("tree", F.lit(1).cast("long").alias("node"), "x", "y")
    for depth in range(max_depth):
        if not frontier:
            break
        hist = (
            rows.select("tree", "node", "y", F.posexplode("x").alias("f0", "v"))
            .groupBy("tree", "node", (F.col("f0") + 1).alias("f"), "v")
            .agg(
                F.sum((F.col("y") == 0).cast("long")).alias("n0"),
                F.sum((F.col("y") == 1).cast("long")).alias("n1"),
            )
        )
        nxt = set()
        for r in _best_splits(hist).collect():
            t, nid = int(r["tree"]), int(r["node"])
            n = trees[t][nid]
            trees[t][nid] = replace(n, feature=int(r["f"]) - 1, threshold=float(r["threshold"]))
            l0, l1 = int(r["l0"]), int(r["l1"])
            left, right = Node(2 * nid, l0, l1), Node(2 * nid + 1, n.n0 - l0, n.n1 - l1)
            for child in (left, right):
                trees[t][child.node_id] = child
                if child.n0 and child.n1:
                    nxt.add((t, child.node_id))
        rows = _next_level(rows, split_table(data.sparkSession, trees, frontier))
        if (depth + 1) % CARRIED_LEVELS == 0 and depth + 1 < max_depth and nxt:
            rows = materialize(rows)
        frontier = nxt
    return trees


def growth_order(full: Tree) -> dict[int, int]:
    """The rank of each split by its weighted impurity decrease, compared exactly; ties to the lower node id."""

    def spread(n: Node) -> Fraction:
        return Fraction(n.n0 * n.n1, n.n or 1)

    decrease = {k: spread(n) - spread(full[2 * k]) - spread(full[2 * k + 1]) for k, n in full.items() if n.feature is not None}
    return {k: rank for rank, k in enumerate(sorted(decrease, key=lambda k: (-decrease[k], k)))}


def best_first(full: Tree, max_leaf_nodes: int | None, max_depth: int | None = None, order: dict[int, int] | None = None) -> Tree:
    """The tree best-first growth reaches within a leaf cap and a depth limit.

    A node's best split depends only on its own rows, so repeatedly taking the
    frontier leaf with the largest impurity decrease (ties to the lower node
    id) from the full tree gives the same tree as growing best-first from
    scratch. ``order`` is the tree's :func:`growth_order`, for callers that cut
    it many times.
    """
    order = order or growth_order(full)
    keep: Tree = {}
    frontier: list[tuple[int, int]] = []

    def push(nid: int):
        node = full[nid]
        if node.feature is not None and (max_depth is None or node.depth < max_depth):
            heapq.heappush(frontier, (order[nid], nid))
        keep[nid] = node.as_leaf()

    push(1)
    leaves = 1
    while frontier and (max_leaf_nodes is None or leaves < max_leaf_nodes):
        _, nid = heapq.heappop(frontier)
        keep[nid] = full[nid]
        push(2 * nid)
        push(2 * nid + 1)
        leaves += 1
    return keep


def node_rows(tree: Tree, features=FEATURES) -> list[tuple]:
    return [
        (
            n.node_id,
            n.depth,
            features[n.feature] if n.feature is not None else None,
            n.threshold,
            n.n0,
            n.n1,
            n.gini,
            n.prediction,
        )
        for n in sorted(tree.values(), key=lambda n: n.node_id)
    ]


def nodes_frame(spark: SparkSession, tree: Tree, features=FEATURES) -> DataFrame:
    """The node table of a tree (model metadata, at most a few thousand rows)."""
    return spark.createDataFrame(node_rows(tree, features), NODE_SCHEMA)


def tree_from_rows(rows, features=FEATURES) -> Tree:
    """Rebuild a tree from node-table rows (for example read back from storage)."""
    out: Tree = {}
    for r in rows:
        f = r["feature"]
        out[int(r["node_id"])] = Node(
            int(r["node_id"]),
            int(r["n0"]),
            int(r["n1"]),
            features.index(f) if f is not None else None,
            float(r["threshold"]) if r["threshold"] is not None else None,
        )
    return out
