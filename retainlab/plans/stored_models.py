"""Models trained from the stored report: predictions of open cohorts, and the
record of the models in force.

Both jobs read the report table only; the event logs were read once, when the
slices were built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date
from retainlab.operators import metrics as metric_ops
from retainlab.operators import tree as tree_ops
from retainlab.plans.build import DEFAULT_APP, DEFAULT_LANGUAGE, WINDOW_DAYS, app_reports, cohort_build_all_rows
from retainlab.plans.modeling import TRAIN_DAYS, model_rows, training_window
from retainlab.plans.pipeline import new_run_root
from retainlab.plans.registry import ModelRegistry, model_name, seed_bootstrap
from retainlab.plans.storage import ReportStore
from retainlab.schemas import MEMBER_KEY
from retainlab.session import materialize

MAX_DEPTH = 4
# When a gate fails, the trees of so many dates are grown in one pass.
DATES_AHEAD = 14
PAIR = ["app_name", "puzzle_language"]


def _between(first: dt.date, last: dt.date):
    return F.col("install_date").between(F.lit(first), F.lit(last))


def _counts(rows: DataFrame, name: str, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def predict_open_cohorts(store: ReportStore, registry: ModelRegistry, run_date, *, days: int = WINDOW_DAYS, train_days: int = TRAIN_DAYS,
                         max_depth: int = MAX_DEPTH) -> DataFrame:
    """Train a tree for each app and language on the newest cohorts whose week
    two is over, predict those whose week two is still open, and count rows.

    All trees grow in the same passes over the stored rows. Each is registered,
    and the predictions are stored. A pair without training rows has no tree,
    and its predictions stay as they are.
    """
    spark, r = store.spark, as_date(run_date)
    last = r - dt.timedelta(days=2 * days + 1)
    first = last - dt.timedelta(days=train_days - 1)
    open_range = _between(r - dt.timedelta(days=2 * days), r - dt.timedelta(days=days + 1))
    stored = store.read()
    train = materialize(model_rows(stored.where(_between(first, last))))
    pairs = [tuple(x) for x in stored.where(open_range | _between(first, last)).select(*PAIR).distinct().orderBy(*PAIR).collect()]
    numbered = F.broadcast(spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "tree int, app_name string, puzzle_language string"))
    trees = tree_ops.grow(train.join(numbered, PAIR), max_depth=max_depth, tree_col="tree")
    registry.register_all([
        (tree, {"app_name": pairs[k][0], "puzzle_language": pairs[k][1], "train_start": first, "train_end": last, "training_rows": tree[1].n, "max_depth": max_depth})
        for k, tree in sorted(trees.items())])

    kept = model_rows(stored.where(open_range))
    classes = spark.createDataFrame([(k, n.node_id, n.prediction) for k, tree in trees.items() for n in tree.values() if n.feature is None],
                                    "tree int, leaf long, retention_predict int")
    reached = tree_ops.with_leaf(kept.join(numbered, PAIR), trees, tree_id=F.col("tree"))
    store.merge_predictions(materialize(reached.join(F.broadcast(classes), ["tree", "leaf"]).select(*MEMBER_KEY, "retention_predict")))

    by = [*PAIR, "install_date"]
    predicted = F.col("retention_predict")
    built = store.read().where(open_range).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_built"), F.count(predicted).alias("rows_predicted"), F.count(F.when(predicted == 1, 1)).alias("predicted_return"))
    counted = (
        built.join(_counts(model_rows(store.read().where(open_range)), "rows_kept", by), by, "left")
        .join(_counts(store.read().where(_between(first, last)), "training_rows_read", PAIR), PAIR, "left")
        .join(_counts(train, "training_rows_kept", PAIR), PAIR, "left")
    )
    numbers = ["training_rows_read", "training_rows_kept", "rows_built", "rows_kept", "rows_predicted", "predicted_return"]
    return counted.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers])


def _trees_for(rows: DataFrame, dates: list[dt.date], max_depth: int, train_days: int) -> dict[dt.date, tree_ops.Tree]:
    """The tree of each date, grown on the cohorts before it; none for a date without such rows."""
    windows = F.broadcast(rows.sparkSession.createDataFrame([(k, *training_window(d, train_days)) for k, d in enumerate(dates)], "tree int, first date, last date"))
    mine = rows.join(windows, F.col("install_date").between(F.col("first"), F.col("last")))
    return {dates[k]: tree for k, tree in tree_ops.grow(materialize(mine), max_depth=max_depth, tree_col="tree").items()}


def score_with_registered_models(stored: DataFrame, registry: ModelRegistry, *, app: str, language: str, days: int = WINDOW_DAYS,
                                 train_days: int = TRAIN_DAYS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Score every stored cohort of an app and language with the model that was
    in force on its scoring date.

    Cohorts are scored in ascending order. The model in force scores all
    cohorts that are left in one pass; at the first that fails the quality
    gate, a tree trained on the cohorts before it takes over from the next one
    on. The registry holds the model to start with, and in the end all new
    ones with their training windows.
    """
    spark = stored.sparkSession
    rows = materialize(model_rows(stored))
    dates = [r["install_date"] for r in rows.select("install_date").distinct().orderBy("install_date").collect()]
    entry, tree = registry.latest(app, language)
    name = entry["model_name"] if entry["train_end"] else None
    found, new, grown, k = [], [], {}, 0
    while k < len(dates):
        scored = rows.where(F.col("install_date") >= F.lit(dates[k])).withColumn("predicted", tree_ops.predict_column(tree, F.col("features")))
        rates = metric_ops.with_gate(metric_ops.score_rates(metric_ops.confusion_counts(scored, ["install_date"], "label", "predicted")))
        replaced = False
        for r in rates.orderBy("install_date").collect():
            found.append((r["install_date"], r["install_date"] + dt.timedelta(days=2 * days + 1), name, *(r[c] for c in rates.columns[1:])))
            k += 1
            if r["gate_passed"]:
                continue
            if r["install_date"] not in grown:
                ahead = dates[k - 1 : k - 1 + DATES_AHEAD]
                grown |= dict.fromkeys(ahead) | _trees_for(rows, ahead, max_depth, train_days)
            if grown[r["install_date"]]:
                tree, (start, end) = grown[r["install_date"]], training_window(r["install_date"], train_days)
                name, replaced = model_name(end), True
                new.append((tree, {"app_name": app, "puzzle_language": language, "train_start": start, "train_end": end, "training_rows": tree[1].n, "max_depth": max_depth}))
                break
        if not replaced:
            break
    registry.register_all(new)
    return spark.createDataFrame(found, "install_date date, scoring_date date, model_name string, tn long, fp long, fn long, tp long, "
                                        "accuracy double, false_omission_rate double, gate_passed boolean")


# ---------------------------------------------------------------- jobs


def predict_open_cohorts_job(spark: SparkSession, data_dir: str, *, run_date="2026-04-20") -> DataFrame:
    """Store every cohort's report, then predict the cohorts whose second week is open."""
    root = new_run_root(spark, "open_cohorts")
    store = ReportStore(spark, root + "/report")
    store.replace_slices(cohort_build_all_rows(spark, data_dir), [], job="cohort_build_all")
    return predict_open_cohorts(store, ModelRegistry(spark, root + "/models"), run_date)


def score_with_registered_models_job(spark: SparkSession, data_dir: str, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE) -> DataFrame:
    """Store an app's report, then score each cohort with the model in force, from the stand-in tree on."""
    root = new_run_root(spark, "registered_models")
    store, registry = ReportStore(spark, root + "/report"), ModelRegistry(spark, root + "/models")
    store.replace_slices(app_reports(spark, data_dir, app=app, language=language), [], job="app_reports")
    seed_bootstrap(registry, app, language)
    return score_with_registered_models(store.read(), registry, app=app, language=language)
