"""Studies of the retention tree: how early it can predict, and which features it needs.

Each study lays out several variants of the same players' rows. The trees of
all variants grow in the same passes over the training rows, and are compared
on the cohorts that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import metrics as metric_ops
from retainlab.operators import tree as tree_ops
from retainlab.operators.cohort import cohort_members
from retainlab.operators.features import early_reports, player_activity
from retainlab.operators.prepare import report_features, report_label
from retainlab.plans.build import DEFAULT_APP, DEFAULT_LANGUAGE, WINDOW_DAYS, app_reports, cohort_events, load_installs, load_logs
from retainlab.plans.modeling import DEFAULT_TRAIN_DATE, TRAIN_DAYS, training_window
from retainlab.schemas import FEATURES
from retainlab.session import materialize

MAX_DEPTH = 4
COUNTS, RATES = ["tn", "fp", "fn", "tp"], ["accuracy", "false_omission_rate", "auc"]


def compare_variants(rows: DataFrame, variants: list[int], install_date, *, max_depth: int = MAX_DEPTH, train_days: int = TRAIN_DAYS) -> DataFrame:
    """One row for each of ``variants``: how well a tree trained on the cohorts
    before ``install_date`` predicts those from that date on.

    ``rows`` has variant, install_date, features and label. The AUC ranks
    players by the share of returns among their leaf's training rows. A
    variant without training rows has counts of 0 and no rates.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    start, end = training_window(install_date, train_days)
    trees = tree_ops.grow(rows.where(F.col("install_date").between(F.lit(start), F.lit(end))), max_depth=max_depth, tree_col="variant")
    leaves = spark.createDataFrame([(k, n.node_id, n.prediction, n.score) for k, tree in trees.items() for n in tree.values() if n.feature is None],
                                   "variant int, leaf long, predicted int, score double")
    later = tree_ops.with_leaf(rows.where(F.col("install_date") > F.lit(end)), trees, tree_id=F.col("variant"))
    scored = later.join(F.broadcast(leaves), ["variant", "leaf"])
    rates = metric_ops.score_rates(metric_ops.confusion_counts(scored, ["variant"], "label", "predicted"))
    auc = metric_ops.roc_auc(scored, ["variant"], "score", "label").select("variant", "auc")
    trained = spark.createDataFrame([(k, trees[k][1].n if k in trees else 0) for k in variants], "variant int, train_players long")
    found = trained.join(rates, "variant", "left").join(auc, "variant", "left")
    return found.select("variant", "train_players", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS], *RATES)


def early_prediction(reports: DataFrame, install_date, *, days: int = WINDOW_DAYS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """How well a return can be predicted after each of the first days, from :func:`early_reports`."""
    rows = reports.select(F.col("days_seen").alias("variant"), "install_date", report_features().alias("features"), report_label().alias("label"))
    return compare_variants(rows, list(range(1, days + 1)), install_date, max_depth=max_depth).withColumnRenamed("variant", "days_seen")


def feature_ablation(reports: DataFrame, install_date, *, days: int = WINDOW_DAYS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The tree with all features, without each in turn, and without purchases made after the observation week.

    A feature is left out by giving all players the same value, on which no
    tree can split.
    """
    known = F.coalesce(F.col("first_iap_date") < F.date_add("install_date", days), F.lit(False)).cast("double")
    instead = {"all": {}} | {name: {name: F.lit(0.0)} for name in FEATURES} | {"no_late_purchases": {"iap_status_m": known}}
    features = [F.array(*[changed.get(name, F.col("x")[k]) for k, name in enumerate(FEATURES)]) for changed in instead.values()]
    rows = reports.select("install_date", "first_iap_date", report_features().alias("x"), report_label().alias("label")).select(
        "install_date", "label", F.posexplode(F.array(*features)).alias("variant", "features"))
    names = F.array(*map(F.lit, instead))
    compared = compare_variants(rows, list(range(len(instead))), install_date, max_depth=max_depth)
    return compared.select(names[F.col("variant")].alias("variant"), *COUNTS, *RATES)


# ---------------------------------------------------------------- jobs


def early_prediction_job(spark: SparkSession, data_dir: str, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE) -> DataFrame:
    """How early in the first week a return can be predicted."""
    members = cohort_members(load_installs(spark, data_dir), app=app, language=language)
    activity = player_activity(cohort_events(load_logs(spark, data_dir), app=app, language=language))
    return early_prediction(early_reports(activity, members), install_date)


def feature_ablation_job(spark: SparkSession, data_dir: str, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE) -> DataFrame:
    """Which features the tree needs, and what leaking purchase dates add."""
    return feature_ablation(app_reports(spark, data_dir, app=app, language=language), install_date)
