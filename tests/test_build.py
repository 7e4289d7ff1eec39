import datetime as dt


import pytest
from pyspark.sql import functions as F

from cases import D, ev, install_row, tables, ts
from helpers import assert_same_rows
from retainlab.operators.cohort import clean_installs, cohort_members, install_validation
from retainlab.plans import build, build_sql
from retainlab.plans.build import build_reports
from retainlab.schemas import LOG_NAMES


def test_flagship_matches_relational_statement(spark, sf001):
    assert_same_rows(build.cohort_build_all_rows(spark, sf001), build_sql.COHORT_BUILD_ALL_SQL, sf001)


def test_flagship_on_odd_rows(spark, odd):
    assert_same_rows(build.cohort_build_all_rows(spark, odd), build_sql.COHORT_BUILD_ALL_SQL, odd)
    assert_same_rows(build.retention_table_rows(spark, odd), build_sql.RETENTION_TABLE_SQL, odd)


def test_one_player_end_to_end(spark):
    installs, logs = tables(
        spark,
        [install_row()],
        play_levels=[ev(ts(0, 10), 3, 180)],
        challenge_play_levels=[
            ev(ts(1, 9), None, 9, "2026-03-03"),
            ev(ts(1, 9), None, 9, "2026-03-03"),  # the same row twice
            ev(ts(1, 9, 30), 4, 1, "2026-03-03"),
        ],
        coin_gains=[ev(ts(2, 8), 50, 180, 25)],
        sys_new_taps=[ev(ts(2, 9), None, "enjoy-no"), ev(ts(6, 23, 59, 59), None, "enjoy-yes")],
        item_use=[ev(ts(4, 12), None, "shuffle"), ev(ts(7, 0), None, "shuffle")],
    )
    r = build_reports(installs, logs, install_date=D, app="word_trek", language="En").collect()
    assert len(r) == 1
    row = r[0]
    # Active on days 0, 1, 2 and 6; the day-4 shuffle is not week-one activity.
    assert (row.level_max, row.load_days, row.challenge_gids, row.challenge_games) == (3, 4, 1, 2)
    assert row.coin_after == 205 and row.enjoy_status == "enjoy-yes"
    assert row.retention_ts == ts(7, 0) and row.retention_predict is None


def test_window_edges(spark):
    installs, logs = tables(
        spark,
        [install_row()],
        play_levels=[ev(ts(d), d + 10, None) for d in (-1, 0, 6, 7, 13, 14)],
    )
    row = build_reports(installs, logs).collect()[0]
    assert row.load_days == 2 and row.level_max == 16
    assert row.retention_ts == ts(7)


def test_outcome_only_player_has_no_row_and_language_must_match(spark):
    installs, logs = tables(
        spark,
        [install_row(user=1), install_row(user=2)],
        play_levels=[ev(ts(8), 1, 1, key=(1, "word_trek", "ios", "En")), ev(ts(1), 1, 1, key=(2, "word_trek", "ios", "En-US"))],
    )
    assert build_reports(installs, logs).count() == 0


def test_conflicting_installs_are_left_out_and_repeats_collapse(spark):
    installs, logs = tables(
        spark,
        [install_row(user=1, nation="US"), install_row(user=1, nation="DE"), install_row(user=2), install_row(user=2)],
        play_levels=[ev(ts(0), 1, 1, key=(1, "word_trek", "ios", "En")), ev(ts(0), 1, 1, key=(2, "word_trek", "ios", "En"))],
    )
    rows = build_reports(installs, logs).collect()
    assert [r.user_id for r in rows] == [2]
    v = {r.user_id: r.status for r in install_validation(installs).collect()}
    assert v == {1: "conflict", 2: "repeat"}
    assert clean_installs(installs).count() == 1


def test_week_two_video_in_other_slot_is_not_a_return(spark):
    installs, logs = tables(
        spark,
        [install_row()],
        play_levels=[ev(ts(0), 1, 1)],
        reward_videos=[ev(ts(8), 1, "other"), ev(ts(9), 1, "Coin")],
        sys_new_taps=[ev(ts(9), 1, "settings")],
        item_use=[ev(ts(10), 1, None)],
    )
    row = build_reports(installs, logs).collect()[0]
    assert row.retention_ts == ts(10)  # any item use returns, even a NULL type


def test_ties_take_the_greater_value(spark):
    installs, logs = tables(
        spark,
        [install_row()],
        play_levels=[ev(ts(3), 1, 10), ev(ts(3), 1, 30), ev(ts(1), 1, 99)],
        sys_new_taps=[ev(ts(2), 1, "enjoy-no"), ev(ts(2), 1, "enjoy-later")],
    )
    row = build_reports(installs, logs).collect()[0]
    assert row.coin_after == 30 and row.enjoy_status == "enjoy-no"


def test_repeats_and_partitioning_change_nothing(spark, sf0001):
    installs, logs = build.load_installs(spark, sf0001), build.load_logs(spark, sf0001)
    base = build_reports(installs, logs).collect()
    doubled = {n: df.unionByName(df).repartition(7) for n, df in logs.items()}
    again = build_reports(installs.repartition(3), doubled).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


def test_laws_hold_on_every_row(spark, sf001):
    r = build.cohort_build_all_rows(spark, sf001)
    bad = r.where(~F.col("load_days").between(1, 7) | (F.col("challenge_gids") > F.col("challenge_games"))).count()
    assert bad == 0


def test_a_key_on_two_dates_gives_a_row_per_date(spark):
    d2 = D + dt.timedelta(days=3)
    installs, logs = tables(
        spark,
        [install_row(date=D), install_row(date=d2)],
        play_levels=[ev(ts(0), 1, 1), ev(ts(4), 5, 1)],
    )
    rows = sorted(build_reports(installs, logs).collect(), key=lambda r: r.install_date)
    assert [(r.install_date, r.load_days, r.level_max) for r in rows] == [(D, 2, 5), (d2, 1, 5)]


def test_cohort_select_is_exact(spark):
    installs, _ = tables(
        spark,
        [install_row(user=1), install_row(user=2, bias="True"), install_row(user=3, platform="web"),
         install_row(user=4, lang="en"), install_row(user=5, app="word_trek "), install_row(user=6, bias=None)],
    )
    got = [r.user_id for r in cohort_members(installs, install_date=D, app="word_trek", language="En").collect()]
    assert got == [1]


def test_prefilter_pushes_bounds_to_the_scan(spark, sf001):
    df = build.retention_table_rows(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ts" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_player_spread_over_many_partitions(spark):
    # One made-up player owns almost every row; the result must not depend on
    # how those rows are spread over input partitions.
    hot = [ev(ts(i % 14, i % 24, i % 60, i % 59), i % 97, 1000 + i) for i in range(3000)]
    cold = [ev(ts(1, 10), 5, 300, key=(2, "word_trek", "ios", "En")), ev(ts(8, 10), 6, 310, key=(2, "word_trek", "ios", "En"))]
    installs, logs = tables(spark, [install_row(), install_row(user=2)], play_levels=hot + cold)
    logs["play_levels"] = logs["play_levels"].repartition(16)
    got = {r.user_id: r for r in build_reports(installs, logs, install_date=D, app="word_trek", language="En").collect()}

    week1 = [r for r in hot if (r[4].date() - D).days <= 6]
    week2 = [r for r in hot if 7 <= (r[4].date() - D).days <= 13]
    last = max(week1, key=lambda r: r[4])
    row = got[1]
    assert row.level_max == max(r[5] for r in week1)
    assert row.load_days == len({r[4].date() for r in week1})
    assert row.coin_after == last[6]
    assert row.retention_ts == min(r[4] for r in week2)
    assert (got[2].level_max, got[2].load_days, got[2].coin_after, got[2].retention_ts) == (5, 1, 300, ts(8, 10))


def test_each_log_is_scanned_once_and_repeats_go_before_the_join(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    built = plan(build.cohort_build_all_rows(spark, sf0001))
    assert built.count("Relation [") == 1 + len(LOG_NAMES)
    events = plan(build.union_events_job(spark, sf0001))
    assert events.index("Join Inner") < events.index("Aggregate [user_id")
