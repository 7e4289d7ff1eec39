"""The daily job, backfills, retraining and the stored-table workflows.

A run is keyed by install date ``D`` and run date ``R``; nothing reads the
clock. The cohort's age ``R - D`` decides the stage:

* ``skip`` (age <= N): week two has not started, nothing is built;
* ``predict`` (N < age <= 2N): features are complete, labels are not;
* ``score`` (age > 2N): labels are complete, so the model is scored and
  gated, and retrained when it fails the gate.

Models are trained on stored report rows. The slice log tells which cohorts are
stored with complete labels; only the others are built from the event logs, all
in one pass. Retraining is sequential by nature: a later date uses the model
that an earlier date registered.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.functions.columns import as_date, count_if, ratio, round4
from retainlab.operators import cohort as cohort_ops
from retainlab.operators import events as event_ops
from retainlab.operators import features as feature_ops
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
from retainlab.plans.modeling import DEFAULT_TRAIN_DATE, TRAIN_DAYS, model_rows, predict_with, training_window
from retainlab.plans.registry import REGISTRY_COLUMNS, ModelRegistry, seed_bootstrap
from retainlab.plans.storage import ReportStore
from retainlab.schemas import LABEL, MEMBER_KEY, REPORT_COLUMNS
from retainlab.session import materialize, state_path

DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("install_date", T.DateType()),
        T.StructField("current_model", T.StringType()),
        T.StructField("previous_model", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("changed", T.LongType()),
        T.StructField("to_return", T.LongType()),
        T.StructField("to_churn", T.LongType()),
        T.StructField("changed_share", T.DoubleType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("install_date", T.DateType()),
        T.StructField("stage", T.StringType()),
        T.StructField("rows_built", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("false_omission_rate", T.DoubleType()),
        T.StructField("gate_passed", T.BooleanType()),
        T.StructField("retrained", T.BooleanType()),
    ]
)


def stage_of(age: int, days: int = WINDOW_DAYS) -> str:
    if age <= days:
        return "skip"
    if age <= 2 * days:
        return "predict"
    return "score"


def stage_column(age, days: int = WINDOW_DAYS):
    return F.when(age <= days, "skip").when(age <= 2 * days, "predict").otherwise("score")


def cohort_maturity(installs: DataFrame, run_date, *, app: str, language: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Stage of every install date of an app and language on ``run_date``."""
    age = F.datediff(F.lit(as_date(run_date)), F.col("install_date"))
    return (
        installs.where((F.col("app_name") == app) & (F.col("puzzle_language") == language) & F.col("install_date").isNotNull())
        .select("install_date")
        .distinct()
        .select("install_date", age.cast("int").alias("age"), stage_column(age, days).alias("stage"))
    )


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's tables, below the shared checkpoint root."""
    return state_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------- retraining


def retrain(spark, reports: DataFrame, registry: ModelRegistry, *, app: str, language: str, install_date, train_days: int = TRAIN_DAYS):
    """Grid-search, refit and register a tree on the given training-window rows.

    Returns ``(registry_row, tree)``, or ``None`` when there is no training row.
    """
    start, end = training_window(install_date, train_days)
    split = materialize(tuning.train_test_split(model_rows(reports), MEMBER_KEY))
    n = split.count()
    if n == 0:
        return None
    folded = materialize(tuning.stratified_folds(split.where(F.col("split") == "train"), MEMBER_KEY))
    grid, full = tuning.grid_search_cv(spark, folded, with_refit=True)
    best = tuning.top_results(grid, 1).first()
    if best is None or not full:
        return None
    depth, cap = int(best["max_depth"]), int(best["max_leaf_nodes"])
    # The refit on the whole training split is a best-first cut of the tree
    # grown alongside the fold trees.
    tree = tree_ops.best_first(full, cap, depth)
    rep = tuning.fit_report(tree, split).first()
    row = registry.register(
        tree,
        app=app,
        language=language,
        train_start=start,
        train_end=end,
        training_rows=n,
        max_depth=depth,
        max_leaf_nodes=cap,
        mean_test_auc=best["mean_test_score"],
        train_accuracy=rep["all_train_score"],
        test_accuracy=rep["all_test_score"],
    )
    return row, tree


def save_model(spark, reports: DataFrame, registry: ModelRegistry, *, app: str, language: str, install_date,
               max_depth: int, max_leaf_nodes: int, train_days: int = TRAIN_DAYS):
    """Fit the given candidate on the training split and register it (no grid search).

    Raises ``ValueError`` when the window has no row to learn from, so that no
    later run loads an untrained tree as the latest model.
    """
    start, end = training_window(install_date, train_days)
    split = materialize(tuning.train_test_split(model_rows(reports), MEMBER_KEY))
    n = split.count()
    tree = tuning.fit(split.where(F.col("split") == "train"), max_depth=max_depth, max_leaf_nodes=max_leaf_nodes)
    if not tree:
        raise ValueError(f"no training rows of {app!r}, {language!r} from {start} to {end}")
    rep = tuning.fit_report(tree, split).first()
    row = registry.register(
        tree,
        app=app,
        language=language,
        train_start=start,
        train_end=end,
        training_rows=n,
        max_depth=max_depth,
        max_leaf_nodes=max_leaf_nodes,
        train_accuracy=rep["all_train_score"],
        test_accuracy=rep["all_test_score"],
    )
    return row, tree


# ---------------------------------------------------------------- daily run


@dataclass
class RunContext:
    """What a sequence of daily runs shares: inputs, the report store and the registry."""

    spark: SparkSession
    installs: DataFrame
    logs: dict
    store: ReportStore
    registry: ModelRegistry
    app: str
    language: str
    days: int = WINDOW_DAYS

    def reports(self, start, end) -> DataFrame:
        """Report rows of the install dates in ``[start, end]``, built from the logs."""
        return build_reports(self.installs, self.logs, app=self.app, language=self.language, days=self.days,
                             date_range=(as_date(start), as_date(end)))

    def missing(self, dates: list[dt.date], run_date, job: str | None = None) -> list[dt.date]:
        """Those dates whose slice is not stored, or was stored before its
        labels were complete and before ``run_date``. With ``job``, a slice
        must come from that job."""
        stored = self.store.live_slices().where((F.col("app_name") == self.app) & (F.col("puzzle_language") == self.language))
        if job:
            stored = stored.where(F.col("job") == job)
        complete = F.datediff("built_on", "install_date") > 2 * self.days
        usable = stored.where(complete | (F.col("built_on") >= F.lit(as_date(run_date)))).select("install_date").distinct().collect()
        return sorted(set(dates) - {r["install_date"] for r in usable})

    def store_reports(self, dates: list[dt.date], run_date, job: str) -> None:
        """Build the slices of the given dates in one pass over the logs and store them."""
        if dates:
            rows = self.reports(min(dates), max(dates)).where(F.col("install_date").isin(dates))
            self.store.replace_slices(rows, [(d, self.app, self.language) for d in dates], built_on=run_date, job=job)

    def training_rows(self, install_date, run_date) -> DataFrame:
        """Stored rows of the cohorts before a date; what the store lacks is built first."""
        start, end = training_window(install_date)
        self.store_reports(self.missing(_days(start, end), run_date), run_date, "training_window")
        return self.store.training_window(self.app, self.language, start, end)


def _days(start, end) -> list[dt.date]:
    """Every date from ``start`` to ``end``, both included."""
    s = as_date(start)
    return [s + dt.timedelta(days=k) for k in range((as_date(end) - s).days + 1)]


def _predict(tree, rows: DataFrame) -> DataFrame:
    """Report rows with ``retention_predict`` from ``tree`` (NULL without a model);
    the stored columns themselves are left as built."""
    if tree is None:
        return rows.withColumn("retention_predict", F.lit(None).cast("int"))
    return rows.withColumn("retention_predict", tree_ops.predict_column(tree, prep_ops.report_features()))


def daily_run(ctx: RunContext, install_date, run_date, *, built: DataFrame | None = None) -> tuple:
    """Build, predict, score, gate, retrain if needed, store; returns the run row.

    The date is built from the logs, so a rerun takes in corrected input,
    unless its report rows are given as ``built``.
    """
    d, r = as_date(install_date), as_date(run_date)
    stage = stage_of((r - d).days, ctx.days)
    if stage == "skip":
        return (d, stage, None, None, None, None, None)
    built = materialize(ctx.reports(d, d)) if built is None else built

    def train():
        trained = retrain(ctx.spark, ctx.training_rows(d, r), ctx.registry, app=ctx.app, language=ctx.language, install_date=d)
        return trained[1] if trained else None

    current = ctx.registry.latest(ctx.app, ctx.language)
    tree = current[1] if current else train()
    rows = _predict(tree, built)
    acc = fomr = gate = None
    retrained = False
    if stage == "score":
        scored = rows.withColumn("_actual", prep_ops.report_label())
        m = metric_ops.with_gate(
            metric_ops.score_rates(metric_ops.confusion_counts(scored, [], "_actual", "retention_predict"))
        ).first()
        acc, fomr, gate = m["accuracy"], m["false_omission_rate"], m["gate_passed"]
        retrained = not gate
        # A first model was trained on these very rows a moment ago.
        if retrained and current:
            rows = _predict(train() or tree, built)
    n = ctx.store.replace_slice(rows.select(*REPORT_COLUMNS), d, ctx.app, ctx.language, built_on=r, job="daily_run")
    return (d, stage, n, acc, fomr, gate, retrained)


def _context(spark, data_dir, root, app, language, *, seed=True, days=WINDOW_DAYS) -> RunContext:
    registry = ModelRegistry(spark, root + "/models")
    if seed and registry.latest(app, language) is None:
        seed_bootstrap(registry, app, language)
    return RunContext(spark, load_installs(spark, data_dir), load_logs(spark, data_dir), ReportStore(spark, root + "/report"), registry, app, language, days)


def backfill(ctx: RunContext, start, end, run_date, *, progress_path: str | None = None) -> list[tuple]:
    """Daily runs for every date in ``[start, end]`` in ascending order.

    The slices of the range, and those of its training windows that the store
    lacks, are built in one pass over the logs and stored. With
    ``progress_path`` every finished date is recorded under a key of the
    arguments. A restart skips finished dates, takes the slices that the
    stopped run had stored, and reads the logs only for what is still missing.
    """
    r = as_date(run_date)
    key = hashlib.md5(f"{ctx.app}|{ctx.language}|{as_date(start)}|{as_date(end)}|{r}".encode()).hexdigest()
    done = {}
    if progress_path:
        done = {x["install_date"]: x for x in _read_progress(ctx.spark, progress_path).where(F.col("run_key") == key).collect()}
    job = f"backfill {key if progress_path else uuid.uuid4().hex}"
    due = [d for d in _days(start, end) if d not in done and stage_of((r - d).days, ctx.days) != "skip"]
    if due:
        before = [d for d in _days(due[0] - dt.timedelta(days=TRAIN_DAYS), due[-1]) if d not in due]
        ctx.store_reports(sorted(ctx.missing(due, r, job) + ctx.missing(before, r)), r, job)
    stored, out = ctx.store.read(), []
    for d in _days(start, end):
        if d in done:
            row = tuple(done[d][c] for c in RUN_SCHEMA.fieldNames())
        else:
            row = daily_run(ctx, d, r, built=stored.where(_slice_of(ctx, d)))
            if progress_path:
                ctx.spark.createDataFrame([(key,) + row], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
        out.append(row)
    return out


def _slice_of(ctx: RunContext, day: dt.date):
    return (F.col("install_date") == F.lit(day)) & (F.col("app_name") == ctx.app) & (F.col("puzzle_language") == ctx.language)


PROGRESS_SCHEMA = T.StructType([T.StructField("run_key", T.StringType())] + RUN_SCHEMA.fields)


def _read_progress(spark, path):
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], PROGRESS_SCHEMA)
        raise


# ---------------------------------------------------------------- jobs


def cohort_maturity_job(spark, data_dir, *, run_date="2026-04-10", app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Skip, predict or score per install date, from the cohort's age on the run date."""
    return cohort_maturity(load_installs(spark, data_dir), run_date, app=app, language=language)


def daily_run_job(spark, data_dir, *, install_date=DEFAULT_DATE, run_date="2026-04-10", app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """One daily run, starting from a registry holding the stand-in tree."""
    ctx = _context(spark, data_dir, new_run_root(spark, "daily"), app, language)
    return spark.createDataFrame([daily_run(ctx, install_date, run_date)], RUN_SCHEMA)


def backfill_job(spark, data_dir, *, start="2026-03-08", end="2026-03-22", run_date="2026-03-28", app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Daily runs over an inclusive range, retraining as the gate demands."""
    root = new_run_root(spark, "backfill")
    ctx = _context(spark, data_dir, root, app, language)
    return spark.createDataFrame(backfill(ctx, start, end, run_date, progress_path=root + "/progress"), RUN_SCHEMA)


def retrain_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Retrain on the 56 cohorts before the date; register, then predict and store the date."""
    root = new_run_root(spark, "retrain")
    ctx = _context(spark, data_dir, root, app, language, seed=False)
    d = as_date(install_date)
    trained = retrain(spark, ctx.reports(*training_window(d)), ctx.registry, app=app, language=language, install_date=d)
    if trained is None:
        return spark.createDataFrame([], ctx.registry.entries().select(*REGISTRY_COLUMNS).schema)
    row, tree = trained
    rows = _predict(tree, ctx.reports(d, d)).select(*REPORT_COLUMNS)
    ctx.store.replace_slice(rows, d, app, language, job="retrain")
    return ctx.registry.entries().where(F.col("model_id") == row["model_id"]).select(*REGISTRY_COLUMNS)


def model_save_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, max_depth=6, max_leaf_nodes=100):
    """Fit a given candidate on the training split and store it with a registry row."""
    root = new_run_root(spark, "model_save")
    ctx = _context(spark, data_dir, root, app, language, seed=False)
    row, _ = save_model(spark, ctx.reports(*training_window(install_date)), ctx.registry, app=app, language=language,
                        install_date=install_date, max_depth=max_depth, max_leaf_nodes=max_leaf_nodes)
    return ctx.registry.entries().where(F.col("model_id") == row["model_id"]).select(*REGISTRY_COLUMNS)


def model_load_latest_job(spark, data_dir, *, dates=("2026-04-20", "2026-04-13"), as_of="2026-04-15", app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Save models for two training dates out of order, then pick the latest
    entry overall and as of a date; returns both picks with their node counts."""
    root = new_run_root(spark, "model_load")
    ctx = _context(spark, data_dir, root, app, language, seed=False)
    for d in dates:
        save_model(spark, ctx.reports(*training_window(d)), ctx.registry, app=app, language=language,
                   install_date=d, max_depth=4, max_leaf_nodes=16)
    picks = []
    for label, when in (("latest", None), ("as_of", as_of)):
        r = ctx.registry.latest_entry(app, language, when).select(F.lit(label).alias("pick"), *REGISTRY_COLUMNS, "model_id")
        picks.append(r)
    nodes = spark.read.parquet(ctx.registry.nodes_path).groupBy("model_id").agg(F.count(F.lit(1)).alias("nodes"))
    return picks[0].unionByName(picks[1]).join(nodes, "model_id", "left").drop("model_id")


def model_drift(prepared: DataFrame, current: tree_ops.Tree, previous: tree_ops.Tree) -> DataFrame:
    """Per install date: rows, and how many of them the current tree classes
    differently from the previous one, split by direction of the change.

    Both trees are generated expressions over the same scan, so the comparison
    is one pass and one aggregation with map-side partial counts.
    """
    scored = predict_with(previous, predict_with(current, prepared, "predict_current"), "predict_previous")
    cur, prev = F.col("predict_current"), F.col("predict_previous")
    counts = scored.groupBy("install_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(cur != prev).alias("changed"),
        count_if((prev == 0) & (cur == 1)).alias("to_return"),
        count_if((prev == 1) & (cur == 0)).alias("to_churn"),
    )
    return counts.withColumn("changed_share", round4(ratio("changed", "rows")))


def model_drift_report(prepared: DataFrame, registry: ModelRegistry, *, app: str, language: str, as_of=None) -> DataFrame:
    """Compare the newest registered tree of an app and language with the one
    registered before it, over every prepared row; an empty frame when fewer
    than two trees are registered."""
    entries = registry.recent_entries(app, language, 2, as_of)
    if len(entries) < 2:
        return prepared.sparkSession.createDataFrame([], DRIFT_SCHEMA)
    current, previous = entries
    drift = model_drift(prepared, registry.load(current["model_id"]), registry.load(previous["model_id"]))
    return drift.select(
        "install_date",
        F.lit(current["model_name"]).alias("current_model"),
        F.lit(previous["model_name"]).alias("previous_model"),
        "rows",
        "changed",
        "to_return",
        "to_churn",
        "changed_share",
    )


def model_drift_report_job(spark, data_dir, *, dates=("2026-04-13", "2026-04-20"), app=DEFAULT_APP, language=DEFAULT_LANGUAGE,
                           max_depth=6, max_leaf_nodes=100):
    """Register a tree for each training date in turn, then report per cohort
    of the app how many players the newest tree classes differently from the
    tree before it: the size of the decision change a retrain brings."""
    root = new_run_root(spark, "model_drift")
    ctx = _context(spark, data_dir, root, app, language, seed=False)
    for d in dates:
        save_model(spark, ctx.reports(*training_window(d)), ctx.registry, app=app, language=language,
                   install_date=d, max_depth=max_depth, max_leaf_nodes=max_leaf_nodes)
    prepared = prep_ops.prepare_features(app_reports(spark, data_dir, app=app, language=language))
    return model_drift_report(prepared, ctx.registry, app=app, language=language)


def _store_job(spark, job):
    return ReportStore(spark, new_run_root(spark, job) + "/report")


def replace_cohort_slice_job(spark, data_dir, *, d1="2026-03-15", d2="2026-03-16", language=DEFAULT_LANGUAGE):
    """Store four slice builds (one of them twice) and return the stored table."""
    store = _store_job(spark, "replace")
    installs, logs = load_installs(spark, data_dir), load_logs(spark, data_dir)
    for d, app in ((d1, "word_trek"), (d1, "word_trek_hd"), (d2, "word_trek"), (d1, "word_trek")):
        rows = build_reports(installs, logs, install_date=d, app=app, language=language)
        store.replace_slice(rows, d, app, language, job="replace_cohort_slice")
    return store.read()


def write_predictions_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Store two dates, merge the stand-in tree's predictions for the first (twice), return the table."""
    store = _store_job(spark, "predictions")
    installs, logs = load_installs(spark, data_dir), load_logs(spark, data_dir)
    d = as_date(install_date)
    for day in (d, d + dt.timedelta(days=1)):
        store.replace_slice(build_reports(installs, logs, install_date=day, app=app, language=language), day, app, language)
    rows = store.read().where((F.col("install_date") == F.lit(d)) & (F.col("app_name") == app) & (F.col("puzzle_language") == language))
    preds = materialize(predict_with(tree_ops.BOOTSTRAP_TREE, prep_ops.prepare_features(rows), out="retention_predict").select(*MEMBER_KEY, "retention_predict"))
    store.merge_predictions(preds)
    store.merge_predictions(preds)
    return store.read()


def append_report_rows_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Append one cohort's rows twice to an empty table and return the table."""
    store = _store_job(spark, "append")
    rows = materialize(build_reports(load_installs(spark, data_dir), load_logs(spark, data_dir), install_date=install_date, app=app, language=language))
    store.append(rows)
    store.append(rows)
    return store.read()


def scan_training_window_job(spark, data_dir, *, install_date=DEFAULT_TRAIN_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Store every cohort's rows, then read the 56 install dates before the date for one app and language."""
    store = _store_job(spark, "window")
    all_rows = build_reports(load_installs(spark, data_dir), load_logs(spark, data_dir))
    store.replace_slices(all_rows, [], job="cohort_build_all")
    return store.training_window(app, language, *training_window(install_date))


def rebuild_matured_cohorts_job(spark, data_dir, *, run_date="2026-05-20", app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """First build every cohort as seen on day I+8, store it, then rebuild the
    slices whose labels were incomplete once they mature; report both counts."""
    r = as_date(run_date)
    store = _store_job(spark, "rebuild")
    installs, logs = load_installs(spark, data_dir), load_logs(spark, data_dir)
    members = cohort_ops.cohort_members(installs, app=app, language=language)
    events = event_ops.unified_events(logs, app=app, language=language)
    # Arrived before midnight starting day I+8 <=> arrival date earlier than I+8.
    activity = feature_ops.player_activity(events, arrival_day=F.to_date("recv_ts"))
    first_day = days + 1
    # Both builds (as of day I+8, and with every row) in one join and one
    # aggregation; the full one is used for the slices that have matured.
    versions = materialize(feature_ops.member_report_versions(activity, members, days=days, arrival_before=F.date_add("install_date", first_day)))
    before = feature_ops.report_version(versions, early=True)
    dates = [x["install_date"] for x in members.select("install_date").distinct().collect()]

    def with_predictions(rows):
        return _predict(tree_ops.BOOTSTRAP_TREE, rows).select(*REPORT_COLUMNS)

    built_on = {d: d + dt.timedelta(days=first_day) for d in dates}
    store.replace_slices(with_predictions(before), [(d, app, language) for d in dates], built_on=built_on, job="first_build")
    # Slices built before their labels were complete, and mature by now.
    log = store.slice_log().where(F.col("job") == "first_build").collect()
    matured = sorted(
        x["install_date"] for x in log
        if (x["built_on"] - x["install_date"]).days <= 2 * days and (r - x["install_date"]).days > 2 * days
    )
    after = feature_ops.report_version(versions, early=False).where(F.col("install_date").isin(matured))
    store.replace_slices(with_predictions(after), [(d, app, language) for d in matured], built_on=r, job="rebuild")

    def counts(df, suffix):
        return df.groupBy("install_date").agg(
            F.count(F.lit(1)).alias(f"rows_{suffix}"),
            count_if(F.col("retention_ts").isNotNull()).alias(f"retained_{suffix}"),
        )

    base = spark.createDataFrame([(d,) for d in matured], "install_date date")
    out = base.join(counts(before, "before"), "install_date", "left").join(counts(after, "after"), "install_date", "left")
    return out.select(
        "install_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "retained_before", "retained_after")],
    )
