"""Model input, scoring reports, tree fits and the grid search, as jobs.

Training rows are the prepared report rows of one app and language whose
install date lies in the 56 days before a given date. They are checkpointed
once, because tree growth scans them once per level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date
from retainlab.operators import metrics as metric_ops
from retainlab.operators import prepare as prep_ops
from retainlab.operators import tree as tree_ops
from retainlab.operators import tuning
from retainlab.plans.build import (
    DEFAULT_APP,
    DEFAULT_DATE,
    DEFAULT_LANGUAGE,
    WINDOW_DAYS,
    app_reports,
    build_reports,
    load_installs,
    load_logs,
)
from retainlab.schemas import FEATURES, LABEL, MEMBER_KEY
from retainlab.session import materialize

TRAIN_DAYS = 56
DEFAULT_TRAIN_DATE = "2026-04-20"


def training_window(install_date, train_days: int = TRAIN_DAYS) -> tuple[dt.date, dt.date]:
    """The inclusive install-date range a model for ``install_date`` trains on."""
    d = as_date(install_date)
    return d - dt.timedelta(days=train_days), d - dt.timedelta(days=1)


def training_reports(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """Report rows of the training window, built from the logs."""
    return build_reports(
        load_installs(spark, data_dir),
        load_logs(spark, data_dir),
        app=app,
        language=language,
        days=days,
        date_range=training_window(install_date),
    )


def model_rows(reports: DataFrame) -> DataFrame:
    """Prepared and assembled rows: key, ``features`` array and ``label``."""
    return prep_ops.assemble_features(prep_ops.prepare_features(reports))


def split_rows(rows: DataFrame) -> DataFrame:
    return tuning.train_test_split(rows, MEMBER_KEY)


def training_set(spark, data_dir, **kw) -> DataFrame:
    """Materialised training rows with their holdout split."""
    return materialize(split_rows(model_rows(training_reports(spark, data_dir, **kw))))


def folded_set(split: DataFrame) -> DataFrame:
    """The 'train' rows with their stratified fold, materialised."""
    return materialize(tuning.stratified_folds(split.where(F.col("split") == "train"), MEMBER_KEY))


def prepared_app_rows(spark, data_dir):
    return prep_ops.prepare_features(app_reports(spark, data_dir))


def fixed_tree_scored(prepared: DataFrame) -> DataFrame:
    """Prepared rows with the class of the stand-in tree (returns if active >= 5 days)."""
    x = prep_ops.assemble_features(prepared).select(*MEMBER_KEY, "features")
    return prepared.join(x, MEMBER_KEY, "inner").withColumn(
        "retention_predict_m", tree_ops.predict_column(tree_ops.BOOTSTRAP_TREE, F.col("features"))
    ).drop("features")


def predict_with(tree: tree_ops.Tree, prepared: DataFrame, out: str = "retention_predict_m") -> DataFrame:
    """Prepared rows with the class ``tree`` predicts, from the features in model order."""
    feats = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return prepared.withColumn(out, tree_ops.predict_column(tree, feats))


# ---------------------------------------------------------------- jobs


def prepare_features_job(spark, data_dir):
    """Report rows of word_trek / En cleaned into model input."""
    return prepared_app_rows(spark, data_dir)


def assemble_features_job(spark, data_dir):
    """The seven-feature array and label of every prepared row."""
    return prep_ops.assemble_features(prepared_app_rows(spark, data_dir))


def tree_predict_job(spark, data_dir):
    """Prepared rows with the class the stand-in tree predicts."""
    return predict_with(tree_ops.BOOTSTRAP_TREE, prepared_app_rows(spark, data_dir))


def prediction_summary_job(spark, data_dir):
    """Predicted rows counted by install date, class, app, platform and language."""
    scored = predict_with(tree_ops.BOOTSTRAP_TREE, prepared_app_rows(spark, data_dir), out="retention_predict")
    return (
        scored.groupBy("install_date", "retention_predict", "app_name", "platform", "puzzle_language")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_matrix_job(spark, data_dir):
    """Actual against predicted return per install date, all four cells."""
    scored = predict_with(tree_ops.BOOTSTRAP_TREE, prepared_app_rows(spark, data_dir))
    return metric_ops.confusion_matrix(scored, ["install_date"], LABEL, "retention_predict_m")


def roc_auc_job(spark, data_dir):
    """Exact AUC of active days as a return score, per install date."""
    return metric_ops.roc_auc(prepared_app_rows(spark, data_dir), ["install_date"], "load_days", LABEL)


def approx_roc_auc_job(spark, data_dir):
    """Binned AUC of the last coin balance as a return score, per install date."""
    return metric_ops.approx_roc_auc(prepared_app_rows(spark, data_dir), ["install_date"], "coin_after", LABEL)


def scored_cohort(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, tree=None):
    reports = build_reports(load_installs(spark, data_dir), load_logs(spark, data_dir), install_date=install_date, app=app, language=language)
    return predict_with(tree or tree_ops.BOOTSTRAP_TREE, prep_ops.prepare_features(reports))


def cohort_scores(scored: DataFrame) -> DataFrame:
    """Confusion counts and rounded rates per install date."""
    counts = metric_ops.confusion_counts(scored, ["install_date"], LABEL, "retention_predict_m")
    return metric_ops.score_rates(counts)


def predict_and_score_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, tree=None):
    """Predict one matured cohort and score it; an empty cohort gives zero counts."""
    d = as_date(install_date)
    scored = scored_cohort(spark, data_dir, install_date=d, app=app, language=language, tree=tree)
    # A global aggregate: one row even when the cohort is empty.
    counts = metric_ops.confusion_counts(scored, [], LABEL, "retention_predict_m")
    return metric_ops.score_rates(counts.select(F.lit(d).alias("install_date"), "*"))


def score_cohorts_job(spark, data_dir, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, tree=None):
    """Per install date: confusion counts, rounded rates and the quality gate."""
    scored = predict_with(tree or tree_ops.BOOTSTRAP_TREE, prep_ops.prepare_features(app_reports(spark, data_dir, app=app, language=language)))
    return metric_ops.with_gate(cohort_scores(scored))


def feature_profile_by_cohort_job(spark, data_dir):
    """Per install date: row count, mean features after filling, and shares of the flags."""
    p = prepared_app_rows(spark, data_dir)
    return p.groupBy("install_date").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in ("level_max", "load_days", "challenge_gids", "challenge_games", "coin_after")],
        F.avg((F.col("enjoy_status_m") == 1).cast("double")).alias("share_enjoy_yes"),
        F.avg(F.col("iap_status_m").cast("double")).alias("share_iap"),
        F.avg(F.col(LABEL).cast("double")).alias("share_retained"),
    )


def feature_quantile_bins_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, n_bins: int = 32, accuracy: int = 10_000):
    """Approximate (q/n_bins)-quantiles of each feature over the training rows.

    One mergeable quantile sketch per feature, combined map-side; the rank
    error is at most 1/accuracy of the row count.
    """
    rows = model_rows(training_reports(spark, data_dir, install_date=install_date))
    long = rows.select(F.posexplode("features").alias("i", "value"))
    names = F.array(*[F.lit(f) for f in FEATURES])
    qs = [q / n_bins for q in range(1, n_bins)]
    per = long.groupBy("i").agg(F.percentile_approx("value", qs, accuracy).alias("vals"))
    return per.select(
        F.element_at(names, F.col("i") + 1).alias("feature"),
        F.posexplode("vals").alias("q0", "value"),
    ).select("feature", (F.col("q0") + 1).cast("int").alias("q"), F.col("value").cast("double"))


def train_test_split_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE):
    """Each training row's holdout split."""
    rows = model_rows(training_reports(spark, data_dir, install_date=install_date))
    return split_rows(rows).select(*MEMBER_KEY, "split")


def stratified_folds_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE):
    """Five class-balanced folds over the training split."""
    rows = split_rows(model_rows(training_reports(spark, data_dir, install_date=install_date)))
    return tuning.stratified_folds(rows.where(F.col("split") == "train"), MEMBER_KEY).select(*MEMBER_KEY, "label", "fold")


def tree_fit_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, max_depth: int = 4):
    """Node table of a depth-limited tree fitted on all training rows."""
    rows = materialize(model_rows(training_reports(spark, data_dir, install_date=install_date)))
    return tree_ops.nodes_frame(spark, tuning.fit(rows, max_depth=max_depth))


def tree_fit_leaf_cap_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, max_depth: int = 11, max_leaf_nodes: int = 100):
    """Node table of a best-first tree limited in depth and leaves, on all training rows."""
    rows = materialize(model_rows(training_reports(spark, data_dir, install_date=install_date)))
    return tree_ops.nodes_frame(spark, tuning.fit(rows, max_depth=max_depth, max_leaf_nodes=max_leaf_nodes))


def grid_search(spark, split: DataFrame) -> DataFrame:
    return tuning.grid_search_cv(spark, folded_set(split))


def grid_search_cv_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE):
    """Cross-validated AUC of the 64 depth / leaf-cap candidates, ranked."""
    return grid_search(spark, training_set(spark, data_dir, install_date=install_date))


def top_grid_results_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, n: int = 5):
    """The five best grid candidates."""
    return tuning.top_results(grid_search_cv_job(spark, data_dir, install_date=install_date), n)


def fit_report_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, max_depth: int = 6, max_leaf_nodes: int = 100):
    """Train and holdout accuracy of a tree refitted on the training split."""
    split = training_set(spark, data_dir, install_date=install_date)
    t = tuning.fit(split.where(F.col("split") == "train"), max_depth=max_depth, max_leaf_nodes=max_leaf_nodes)
    return tuning.fit_report(t, split)


def top_candidates_holdout_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, n: int = 5):
    """The best grid candidates refitted on the training split, with holdout accuracy.

    One full tree is grown on the training split; each candidate is its
    best-first cut, and all candidates are scored in a single pass.
    """
    split = training_set(spark, data_dir, install_date=install_date)
    top = tuning.top_results(grid_search(spark, split), n).collect()
    if not top:
        return spark.createDataFrame([], "max_depth int, max_leaf_nodes int, rank_test_score int, mean_test_score double, all_train_score double, all_test_score double, all_score_diff double")
    full = tree_ops.grow(split.where(F.col("split") == "train"), max_depth=max(r["max_depth"] for r in top))
    base = full.get(0, {})
    aggs = []
    for i, r in enumerate(top):
        t = tree_ops.best_first(base, r["max_leaf_nodes"], r["max_depth"])
        hit = (tree_ops.predict_column(t, F.col("features")) == F.col("label")).cast("double")
        aggs += [
            F.avg(F.when(F.col("split") == "train", hit)).alias(f"tr{i}"),
            F.avg(F.when(F.col("split") == "test", hit)).alias(f"te{i}"),
        ]
    acc = split.agg(*aggs).first()
    rows = [
        (r["max_depth"], r["max_leaf_nodes"], r["rank_test_score"], r["mean_test_score"], acc[f"tr{i}"], acc[f"te{i}"],
         abs(acc[f"tr{i}"] - acc[f"te{i}"]) if acc[f"tr{i}"] is not None and acc[f"te{i}"] is not None else None)
        for i, r in enumerate(top)
    ]
    return spark.createDataFrame(
        rows,
        "max_depth int, max_leaf_nodes int, rank_test_score int, mean_test_score double, all_train_score double, all_test_score double, all_score_diff double",
    )


def leaf_return_rates(spark: SparkSession, tree: tree_ops.Tree, later: DataFrame) -> DataFrame:
    """The player groups a tree tells apart: one row per leaf, with the feature
    bounds that define it, and how many of its training players and of the
    ``later`` ones returned."""
    leaves = [
        (n.node_id, n.prediction, *tree_ops.leaf_bounds(tree, n.node_id, len(FEATURES)), n.n, n.n1)
        for n in sorted(tree.values(), key=lambda n: n.node_id) if n.feature is None
    ]
    groups = spark.createDataFrame(leaves, "node_id int, prediction int, lower array<double>, upper array<double>, train_players long, train_returned long")
    if tree:
        reached = tree_ops.with_leaf(later, {0: tree}).groupBy(F.col("leaf").cast("int").alias("node_id"))
        groups = groups.join(reached.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("back")), "node_id", "left")
    else:
        groups = groups.withColumns({"n": F.lit(0), "back": F.lit(0)})
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    counted = groups.withColumn("later_players", F.coalesce("n", F.lit(0)).cast("long")).withColumn("later_returned", F.coalesce("back", F.lit(0)).cast("long"))
    return counted.select(
        "node_id", "prediction", "lower", "upper", "train_players", "train_returned", rate("train_returned", "train_players").alias("train_rate"),
        "later_players", "later_returned", rate("later_returned", "later_players").alias("later_rate"))


def leaf_return_rates_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, max_depth: int = 4):
    """Fit a tree on the cohorts before a date and check whether its player
    groups still return at their trained rate from that date on."""
    rows = materialize(model_rows(app_reports(spark, data_dir, app=app, language=language)))
    start, end = training_window(install_date)
    train = rows.where(F.col("install_date").between(F.lit(start), F.lit(end)))
    return leaf_return_rates(spark, tuning.fit(train, max_depth=max_depth), rows.where(F.col("install_date") > F.lit(end)))
