import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cases import D, ev, install_row, tables
from retainlab.operators import tree as tree_ops
from retainlab.plans.build import build_reports
from retainlab.plans.pipeline import cohort_maturity, model_drift_report, stage_of
from retainlab.plans.registry import ModelRegistry
from retainlab.plans.storage import ReportStore
from retainlab.schemas import FEATURES


def _rows(spark, apps=("word_trek",), dates=(D,)):
    installs = [install_row(user=i, app=a, date=d) for i, (a, d) in enumerate((a, d) for a in apps for d in dates)]
    logs = [
        ev(dt.datetime.combine(d, dt.time(12)), 1, 1, key=(i, a, "ios", "En"))
        for i, (a, d) in enumerate((a, d) for a in apps for d in dates)
    ]
    return build_reports(*tables(spark, installs, play_levels=logs))


def test_replace_is_idempotent_and_local(spark, scratch_dir):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    rows = _rows(spark, apps=("word_trek", "word_trek_hd")).cache()
    for app in ("word_trek", "word_trek_hd"):
        store.replace_slice(rows.where(F.col("app_name") == app), D, app, "En")
    before = sorted(map(tuple, store.read().collect()))
    store.replace_slice(rows.where(F.col("app_name") == "word_trek"), D, "word_trek", "En")
    assert sorted(map(tuple, store.read().collect())) == before
    store.replace_slice(rows.where(F.lit(False)), D, "word_trek", "En")
    left = store.read().collect()
    assert {r.app_name for r in left} == {"word_trek_hd"}


def test_rows_outside_the_slice_are_refused(spark, scratch_dir):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    with pytest.raises(Exception):
        store.replace_slice(_rows(spark), D + dt.timedelta(days=1), "word_trek", "En")


def test_merge_sets_only_matching_rows(spark, scratch_dir):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    d2 = D + dt.timedelta(days=1)
    rows = _rows(spark, dates=(D, d2)).cache()
    store.replace_slices(rows, [(D, "word_trek", "En"), (d2, "word_trek", "En")])
    preds = rows.where(F.col("install_date") == D).select("user_id", "app_name", "platform", "puzzle_language", "install_date", F.lit(1).alias("retention_predict"))
    stray = preds.withColumn("user_id", F.lit(999))
    store.merge_predictions(preds.unionByName(stray))
    once = sorted(map(tuple, store.read().collect()))
    store.merge_predictions(preds)
    assert sorted(map(tuple, store.read().collect())) == once
    got = {(r.install_date, r.retention_predict) for r in store.read().collect()}
    assert got == {(D, 1), (d2, None)}
    with pytest.raises(ValueError, match="more than once"):
        store.merge_predictions(preds.unionByName(preds))
    assert sorted(map(tuple, store.read().collect())) == once


def test_a_write_that_stops_before_it_takes_effect_changes_nothing(spark, scratch_dir, monkeypatch):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    d2 = D + dt.timedelta(days=1)
    rows = _rows(spark, apps=("word_trek", "word_trek_hd"), dates=(D, d2)).cache()
    store.replace_slices(rows, [])
    before, held = sorted(map(tuple, store.read().collect())), store.read()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    one = rows.where((F.col("install_date") == F.lit(D)) & (F.col("app_name") == "word_trek")).withColumn("level_max", F.lit(99))
    with monkeypatch.context() as m:
        m.setattr(store, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace_slice(one, D, "word_trek", "En")
    assert sorted(map(tuple, store.read().collect())) == before
    # The same write again takes effect for its slice alone; a frame read earlier keeps its rows.
    assert store.replace_slice(one, D, "word_trek", "En") == 1
    assert sorted(r.level_max == 99 for r in store.read().collect()) == [False, False, False, True]
    assert sorted(map(tuple, held.collect())) == before
    assert store.superseded_versions() == []
    store.replace_slice(one, D, "word_trek", "En")
    assert len(store.superseded_versions()) == 1


def test_appended_rows_stay_until_their_slice_is_replaced(spark, scratch_dir):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    rows = _rows(spark).cache()
    store.append(rows)
    store.replace_slices(rows, [])
    store.append(rows)
    store.append(rows.where(F.lit(False)))
    assert store.read().count() == 2
    store.replace_slice(rows, D, "word_trek", "En")
    assert store.read().count() == 1


def test_only_slices_in_force_are_opened(spark, scratch_dir):
    store = ReportStore(spark, os.path.join(scratch_dir, "report"))
    dates = [D + dt.timedelta(days=k) for k in range(4)]
    rows = _rows(spark, dates=dates).cache()
    store.replace_slices(rows, [])
    store.replace_slice(rows.where(F.col("install_date") == F.lit(D)), D, "word_trek", "En")
    files = store.read().select(F.input_file_name().alias("f")).distinct().count()
    assert files == 4
    plan = store.read().where(F.col("install_date") == F.lit(D))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "Filter (" not in plan and "Exchange" not in plan


def test_registry_latest_and_as_of(spark, scratch_dir):
    reg = ModelRegistry(spark, scratch_dir)
    assert reg.latest("word_trek", "En") is None
    late, early = dt.date(2026, 4, 19), dt.date(2026, 4, 12)
    reg.register(tree_ops.BOOTSTRAP_TREE, app="word_trek", language="En", train_end=late)
    reg.register(tree_ops.fixed_tree("load_days", 2.5, 0, 1), app="word_trek", language="En", train_end=early)
    row, t = reg.latest("word_trek", "En")
    assert row.train_end == late and t[1].threshold == 4.5
    row, t = reg.latest("word_trek", "En", as_of=dt.date(2026, 4, 15))
    assert row.train_end == early and t[1].threshold == 2.5
    again = reg.register(tree_ops.BOOTSTRAP_TREE, app="word_trek", language="En", train_end=late)
    assert again.version == 2 and reg.entries().count() == 3
    assert reg.latest("word_trek", "De") is None


@pytest.mark.parametrize("age,stage", [(7, "skip"), (8, "predict"), (14, "predict"), (15, "score"), (-3, "skip")])
def test_stage_boundaries(age, stage):
    assert stage_of(age) == stage


def test_maturity_per_install_date(spark):
    installs, _ = tables(spark, [install_row(date=D), install_row(user=2, date=D + dt.timedelta(days=10))])
    got = {r.install_date: (r.age, r.stage) for r in cohort_maturity(installs, D + dt.timedelta(days=15), app="word_trek", language="En").collect()}
    assert got == {D: (15, "score"), D + dt.timedelta(days=10): (5, "skip")}


def _prepared(spark, rows):
    """Prepared-row shape: install date plus the seven features (load_days varies)."""
    cols = ["install_date"] + FEATURES
    data = [(d,) + tuple(float(ld) if f == "load_days" else 0.0 for f in FEATURES) for d, ld in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {'date' if c == 'install_date' else 'double'}" for c in cols))


def _classes(threshold, load_days):
    return 0 if load_days <= threshold else 1


def test_model_drift_against_brute_force(spark, scratch_dir):
    reg = ModelRegistry(spark, scratch_dir)
    prepared_rows = [(D, ld) for ld in (1, 2.5, 3, 4, 4.5, 5, 7, 7)] + [(D + dt.timedelta(days=1), ld) for ld in (2, 4.5, 4.5)]
    prepared = _prepared(spark, prepared_rows)
    assert model_drift_report(prepared, reg, app="word_trek", language="En").count() == 0
    # Oldest, previous and newest trees; only the newest two are compared.
    reg.register(tree_ops.fixed_tree("load_days", 0.5, 0, 1), app="word_trek", language="En", train_end=dt.date(2026, 4, 5))
    reg.register(tree_ops.BOOTSTRAP_TREE, app="word_trek", language="En", train_end=dt.date(2026, 4, 12))
    assert model_drift_report(prepared, reg, app="word_trek", language="En").count() == 2
    reg.register(tree_ops.fixed_tree("load_days", 2.5, 0, 1), app="word_trek", language="En", train_end=dt.date(2026, 4, 19))
    got = {r.install_date: r for r in model_drift_report(prepared, reg, app="word_trek", language="En").collect()}
    want = {}
    for d, ld in prepared_rows:
        cur, prev = _classes(2.5, ld), _classes(4.5, ld)
        w = want.setdefault(d, [0, 0, 0, 0])
        w[0] += 1
        w[1] += cur != prev
        w[2] += (prev, cur) == (0, 1)
        w[3] += (prev, cur) == (1, 0)
    assert set(got) == set(want)
    for d, (n, changed, to_return, to_churn) in want.items():
        r = got[d]
        assert (r.rows, r.changed, r.to_return, r.to_churn) == (n, changed, to_return, to_churn)
        assert r.changed_share == round(changed / n, 4)
        assert (r.current_model, r.previous_model) == ("2026-04-19(56)", "2026-04-12(56)")
    # As of a date before the newest tree, the older pair is compared.
    older = model_drift_report(prepared, reg, app="word_trek", language="En", as_of=dt.date(2026, 4, 15)).collect()
    assert {r.current_model for r in older} == {"2026-04-12(56)"}


def test_backfill_stores_each_built_date_once_and_resumes(spark, odd, scratch_dir):
    from retainlab.plans import pipeline
    from retainlab.schemas import MEMBER_KEY

    start, end, run = dt.date(2026, 3, 8), dt.date(2026, 3, 14), dt.date(2026, 3, 28)
    ctx = pipeline._context(spark, odd, scratch_dir, "word_trek", "En")
    progress = os.path.join(scratch_dir, "progress")
    runs = pipeline.backfill(ctx, start, end, run, progress_path=progress)
    assert [r[0] for r in runs] == [start + dt.timedelta(days=i) for i in range(7)]
    assert {r[1] for r in runs} == {"score", "predict"} and sum(r[2] for r in runs) > 0
    stored = ctx.store.read()
    for d, stage, n, acc, fomr, gate, retrained in runs:
        assert stage == stage_of((run - d).days)
        want = pipeline.build_reports(ctx.installs, ctx.logs, install_date=d, app="word_trek", language="En")
        got = stored.where(F.col("install_date") == F.lit(d))
        # Every built row is stored once, with the columns as built.
        assert got.count() == want.count() == n
        cols = [c for c in want.columns if c != "retention_predict"]
        assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
        assert got.where(F.col("retention_predict").isNull()).count() == 0
        assert (gate is None) == (stage != "score")
        assert got.select(*MEMBER_KEY).distinct().count() == n
    # A restart with the same arguments finds every date done and writes nothing.
    entries = ctx.registry.entries().count()
    again = pipeline.backfill(pipeline._context(spark, odd, scratch_dir, "word_trek", "En"), start, end, run, progress_path=progress)
    assert again == runs
    assert ctx.registry.entries().count() == entries


def test_a_restarted_backfill_builds_no_date_that_is_stored(spark, odd, scratch_dir, monkeypatch):
    from retainlab.plans import pipeline

    start, end, run = dt.date(2026, 3, 16), dt.date(2026, 3, 21), dt.date(2026, 3, 28)
    progress = os.path.join(scratch_dir, "progress")
    ctx = pipeline._context(spark, odd, scratch_dir, "word_trek", "En")
    commit = ctx.store._commit

    def stopping(version, slices, built_on, job, **options):
        if job == "daily_run" and min(slices)[0] > start + dt.timedelta(days=1):
            raise RuntimeError("stopped")
        commit(version, slices, built_on, job, **options)

    monkeypatch.setattr(ctx.store, "_commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.backfill(ctx, start, end, run, progress_path=progress)
    built = []
    monkeypatch.setattr(pipeline, "build_reports", lambda *a, date_range, **k: built.append(date_range))
    again = pipeline._context(spark, odd, scratch_dir, "word_trek", "En")
    runs = pipeline.backfill(again, start, end, run, progress_path=progress)
    assert built == []
    assert [r[1] for r in runs] == ["predict"] * 5 + ["skip"]
    stored = again.store.read().where(F.col("install_date") >= F.lit(start))
    assert {r[0]: r[2] for r in runs if r[2]} == {r["install_date"]: r["count"] for r in stored.groupBy("install_date").count().collect()}
    assert stored.where("retention_predict is null").isEmpty()
    # On a later day only cohorts whose labels were still open are built anew.
    late = run + dt.timedelta(days=1)
    first = start - dt.timedelta(days=56)
    assert again.missing(pipeline._days(first, end), late) == pipeline._days(run - dt.timedelta(days=14), end)


def test_a_first_model_is_trained_once_on_stored_rows(spark, odd, scratch_dir, monkeypatch):
    from retainlab.plans import pipeline

    ctx = pipeline._context(spark, odd, scratch_dir, "word_trek", "En", seed=False)
    day, calls, real = dt.date(2026, 4, 10), [], pipeline.retrain
    monkeypatch.setattr(pipeline, "retrain", lambda *a, **k: calls.append(a[1].inputFiles()) or real(*a, **k))
    row = pipeline.daily_run(ctx, day, day + dt.timedelta(days=20))
    assert row[1] == "score" and len(calls) == 1
    assert calls[0] and all(ctx.store.path in f for f in calls[0])
    assert ctx.registry.entries().count() == 1
    assert pipeline.daily_run(ctx, day, day + dt.timedelta(days=3)) == (day, "skip", None, None, None, None, None)
