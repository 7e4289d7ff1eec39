import os

import pytest
from pyspark.sql import functions as F

from cases import ev, install_row, tables, ts
from helpers import assert_same_rows
from retainlab.operators import events
from retainlab.operators.cohort import cohort_members
from retainlab.plans import build, build_sql, pipeline_sql
from retainlab.streaming import cohort_stream, install_stream


def _stage(spark, logs, folders, cond):
    for name, df in logs.items():
        df.where(cond).write.mode("append").parquet(folders[name])


def test_streamed_state_equals_batch_build(spark, sf0001, scratch_dir):
    logs = build.load_logs(spark, sf0001)
    members = cohort_members(build.load_installs(spark, sf0001), app="word_trek", language="En")
    state = cohort_stream.CohortStreamState(spark, os.path.join(scratch_dir, "state"), members)
    folders = {n: os.path.join(scratch_dir, "in", n) for n in logs}
    ckpt = os.path.join(scratch_dir, "checkpoint")
    # Late slice first for part of the rows: arrival order must not matter.
    cut = F.lit("2026-04-01").cast("timestamp_ntz")
    _stage(spark, logs, folders, F.col("recv_ts") < cut)
    cohort_stream.run_available(spark, folders, state, ckpt, app="word_trek", language="En")
    _stage(spark, logs, folders, F.col("recv_ts") >= cut)
    cohort_stream.run_available(spark, folders, state, ckpt, app="word_trek", language="En")
    # A resumed query with nothing new changes nothing.
    cohort_stream.run_available(spark, folders, state, ckpt, app="word_trek", language="En")
    assert_same_rows(state.events(), build_sql.UNION_EVENTS_SQL, sf0001)
    assert_same_rows(state.returns(), build_sql.FIRST_RETURN_SQL, sf0001)
    assert_same_rows(state.report(), build_sql.WORD_TREK_EN_REPORT_SQL, sf0001)
    assert_same_rows(state.predictions(), pipeline_sql.STREAM_PREDICT_CLOSED_WINDOWS_SQL, sf0001)


def test_report_stream_covers_every_app_and_language(spark, odd, scratch_dir):
    logs = build.load_logs(spark, odd)
    state = cohort_stream.CohortStreamState(spark, os.path.join(scratch_dir, "state"), cohort_members(build.load_installs(spark, odd)))
    folders = {n: os.path.join(scratch_dir, "in", n) for n in logs}
    _stage(spark, logs, folders, F.lit(True))
    cohort_stream.run_available(spark, folders, state, os.path.join(scratch_dir, "checkpoint"))
    assert_same_rows(state.report(), build_sql.COHORT_BUILD_ALL_SQL, odd)


def test_replay_after_a_stop_at_any_write_completes_the_batch(spark, scratch_dir, monkeypatch):
    early, late = ev(ts(0), 3, 10), ev(ts(9), 5, 20)
    installs, logs = tables(spark, [install_row()], play_levels=[early, late])
    batch = events.unify_log("play_levels", events.event_prefilter(logs["play_levels"]))
    write, results = cohort_stream._append, []
    for stop in range(5):
        state = cohort_stream.CohortStreamState(spark, os.path.join(scratch_dir, str(stop)), cohort_members(installs))
        done = []

        def stopping(df, path):
            if len(done) == stop:
                raise RuntimeError("stopped")
            done.append(path)
            write(df, path)

        if stop < 4:
            monkeypatch.setattr(cohort_stream, "_append", stopping)
            with pytest.raises(RuntimeError):
                state.process_batch(batch, 0)
            monkeypatch.setattr(cohort_stream, "_append", write)
        state.process_batch(batch, 0)
        results.append([sorted(map(str, t.collect())) for t in (state.events(), state.returns(), state.report(), state.predictions())])
    assert all(results[-1]) and all(r == results[-1] for r in results)


def test_install_stream_rejects_late_conflicts(spark, odd, scratch_dir):
    installs = build.load_installs(spark, odd)
    state = install_stream.InstallStreamState(spark, os.path.join(scratch_dir, "state"))
    folder, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "checkpoint")
    half = F.pmod(F.xxhash64(*installs.columns), F.lit(2))
    for part in (1, 0):
        installs.where(half == part).coalesce(1).write.mode("append").parquet(folder)
        install_stream.run_available(spark, folder, state, ckpt)
    assert_same_rows(state.clean(), build_sql.CLEAN_INSTALLS_SQL, odd)
    assert state.rejects().count() > 0
