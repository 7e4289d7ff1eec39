"""Quality metrics of predicted classes and scores, per cohort.

Everything is a grouped aggregation; only the per-group result rows leave the
executors. Rates use ``try_divide`` so an empty denominator yields NULL, and
round half to even at four decimals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.functions.columns import count_if, ratio, round4

# Quality gate: keep a model while accuracy stays at or above this value ...
MIN_ACCURACY = 0.8
# ... and the share of predicted churners who did return stays at or below this.
MAX_FALSE_OMISSION_RATE = 0.2


def confusion_counts(scored: DataFrame, group_by: list[str], actual: str, predicted: str) -> DataFrame:
    """tn, fp, fn, tp per group (0 for absent cells)."""
    a, p = F.col(actual), F.col(predicted)
    return scored.groupBy(*group_by).agg(
        count_if((a == 0) & (p == 0)).alias("tn"),
        count_if((a == 0) & (p == 1)).alias("fp"),
        count_if((a == 1) & (p == 0)).alias("fn"),
        count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, group_by: list[str], actual: str, predicted: str) -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, with its count."""
    c = confusion_counts(scored, group_by, actual, predicted)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)")
    return c.select(*group_by, cells).select(
        *group_by,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.col("n").cast("bigint"),
    )


def accuracy(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    return round4(ratio(tn + tp, tn + fp + fn + tp))


def false_omission_rate(tn: Column, fn: Column) -> Column:
    """FN / (TN + FN): the share of predicted churners who came back."""
    return round4(ratio(fn, tn + fn))


def gate(acc: Column, fomr: Column) -> Column:
    """True when both rounded rates are within bounds; a NULL rate fails."""
    return F.coalesce((acc >= MIN_ACCURACY) & (fomr <= MAX_FALSE_OMISSION_RATE), F.lit(False))


def score_rates(counts: DataFrame) -> DataFrame:
    """Adds accuracy and false omission rate to confusion counts."""
    t = [F.col(c) for c in ("tn", "fp", "fn", "tp")]
    return counts.withColumn("accuracy", accuracy(*t)).withColumn("false_omission_rate", false_omission_rate(t[0], t[2]))


def with_gate(rates: DataFrame) -> DataFrame:
    return rates.withColumn("gate_passed", gate(F.col("accuracy"), F.col("false_omission_rate")))


def roc_auc(scored: DataFrame, group_by: list[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group from counts per distinct score.

    AUC is the share of (positive, negative) pairs ranked correctly, ties
    counting one half. The rows are first reduced to one row per group and
    score value, so the ordered window only sees distinct scores.
    """
    per_score = scored.groupBy(*group_by, score).agg(
        count_if(F.col(label) == 1).alias("pos"),
        count_if(F.col(label) == 0).alias("neg"),
    )
    return auc_from_counts(per_score, group_by, score)


def auc_from_counts(per_score: DataFrame, group_by: list[str], score: str) -> DataFrame:
    """AUC from (group, score, pos, neg) rows with one row per group and score."""
    w = Window.partitionBy(*group_by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    part = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return part.groupBy(*group_by).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_num"),
    ).select(
        *group_by,
        "positives",
        "negatives",
        F.try_divide(F.col("_num"), (F.col("positives") * F.col("negatives")).cast("double")).alias("auc"),
    )


def approx_roc_auc(scored: DataFrame, group_by: list[str], score: str, label: str, *, bins: int = 256) -> DataFrame:
    """ROC AUC per group from binned score counts, within ``1 / bins`` (and the sketch's error) of the exact value.

    Each group has its own bin edges, approximate quantiles of its scores from
    a mergeable sketch, so a small group is binned as finely as a large one.
    A score that is an edge has a bin of its own, so frequent scores are compared
    exactly. Pairs within one bin count one half. The more frequent class has at
    least half of the rows, so at most ``2 / bins`` of the pairs share a bin of
    different scores. Rows without a score are left out.
    """
    x = F.col("_score")
    rows = scored.select(*group_by, F.col(score).cast("double").alias("_score"), F.col(label).alias("_label")).where(x.isNotNull())
    shares = [i / bins for i in range(1, bins)]
    edges = rows.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group_by]).agg(F.percentile_approx(x, shares, 10 * bins).alias("_edges"))
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_by])
    # Binary search: how many edges are below the score.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bins.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get("_edges", at + step - 1) < x, step).otherwise(0))
    binned = rows.join(edges, same_group).withColumn("_below", below)
    on_edge = F.coalesce((F.get("_edges", F.col("_below")) == x).cast("int"), F.lit(0))
    per_bin = binned.groupBy(*group_by, (2 * F.col("_below") + on_edge).alias("bin")).agg(
        count_if(F.col("_label") == 1).alias("pos"),
        count_if(F.col("_label") == 0).alias("neg"),
    )
    return auc_from_counts(per_bin, group_by, "bin")
