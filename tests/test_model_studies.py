"""Comparisons of trees on later cohorts, against plain Python over the same made-up rows."""

import datetime as dt
import random

from cases import D, ev, install_row, tables, ts
from retainlab.operators import tree as tree_ops
from retainlab.operators.cohort import cohort_members
from retainlab.operators.events import unified_events
from retainlab.operators.features import early_reports, member_reports, player_activity
from retainlab.plans import model_studies
from retainlab.schemas import FEATURES, REPORT, REPORT_COLUMNS


def made_up_reports(n=400):
    rng, rows = random.Random(2), []
    for k in range(n):
        day = D + dt.timedelta(days=rng.randint(-20, 10))
        active = rng.randint(1, 7)
        iap = day + dt.timedelta(days=rng.randint(0, 12)) if rng.random() < 0.3 else None
        back = dt.datetime.combine(day + dt.timedelta(days=8), dt.time(9)) if rng.random() < active / 8 or (iap and iap > day + dt.timedelta(days=6)) else None
        rows.append((k, "word_trek", "ios", "En", day, "US", rng.randint(1, 30), active, 0, 0, rng.choice([None, 150, 260]), None, iap, back, None))
    return [dict(zip(REPORT.fieldNames(), r)) for r in rows]


def features_of(r, variant):
    iap = r["first_iap_date"]
    if variant == "no_late_purchases" and iap and iap > r["install_date"] + dt.timedelta(days=6):
        iap = None
    x = [r["level_max"] or 0, r["load_days"], r["challenge_gids"], r["challenge_games"], 200 if r["coin_after"] is None else r["coin_after"], -1, int(iap is not None)]
    return [float(v) for name, v in zip(FEATURES, x) if name != variant]


def leaf_of(tree, x):
    node = tree[1]
    while node.feature is not None:
        node = tree[2 * node.node_id + (x[node.feature] > node.threshold)]
    return node


def test_ablation_equals_trees_grown_without_the_feature(spark):
    reports = made_up_reports()
    found = {r["variant"]: r for r in model_studies.feature_ablation(spark.createDataFrame([tuple(r.values()) for r in reports], REPORT), D).collect()}
    assert set(found) == {"all", "no_late_purchases", *FEATURES}
    for variant, got in found.items():
        rows = [(r["install_date"], features_of(r, variant), int(r["retention_ts"] is not None)) for r in reports]
        train = spark.createDataFrame([(x, y) for day, x, y in rows if day < D], "features array<double>, label int")
        tree = tree_ops.grow(train, max_depth=4)[0]
        later = [(leaf_of(tree, x), y) for day, x, y in rows if day >= D]
        cells = [sum((y, leaf.prediction) == c for leaf, y in later) for c in ((0, 0), (0, 1), (1, 0), (1, 1))]
        assert [got[c] for c in ("tn", "fp", "fn", "tp")] == cells
        pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a, x in later if x for b, y in later if not y]
        assert abs(got["auc"] - sum(pairs) / len(pairs)) < 1e-12


def test_without_training_or_later_rows(spark):
    reports = spark.createDataFrame([tuple(r.values()) for r in made_up_reports(20)], REPORT)
    for rows, trained in ((reports.where("install_date >= '2026-03-02'"), False), (reports.where("install_date < '2026-03-02'"), True), (reports.limit(0), False)):
        found = model_studies.feature_ablation(rows, D).collect()
        assert len(found) == 9
        assert all((r["tn"], r["fp"], r["fn"], r["tp"], r["accuracy"], r["false_omission_rate"], r["auc"]) == (0, 0, 0, 0, None, None, None) for r in found)


def test_early_reports_equal_builds_from_the_first_days_only(spark):
    plays = [ev(ts(d, hh), level, coins, key=(user, "word_trek", "ios", "En"))
             for user, d, hh, level, coins in [(1, 0, 9, 3, 50), (1, 2, 9, 7, 90), (1, 8, 9, 9, 10), (2, 4, 9, 2, None), (2, 6, 1, 5, 70), (3, 9, 9, 1, 1)]]
    challenges = [ev(ts(1, 8), 4, 2, "2026-03-03")] * 2
    installs, logs = tables(spark, [install_row(1, iap=D + dt.timedelta(days=3)), install_row(2), install_row(3)], play_levels=plays, challenge_play_levels=challenges)
    members = cohort_members(installs)
    found = early_reports(player_activity(unified_events(logs)), members)
    for seen in range(1, 8):
        first = {name: log.where(f"ts < date_add(date'{D}', {seen}) or ts >= date_add(date'{D}', 7)") for name, log in logs.items()}
        expected = [r.asDict() for r in member_reports(player_activity(unified_events(first)), members).collect()]
        for r in expected:
            if r["first_iap_date"] and r["first_iap_date"] > D + dt.timedelta(days=seen - 1):
                r["first_iap_date"] = None
        got = [r.asDict() for r in found.where(f"days_seen = {seen}").select(*REPORT_COLUMNS).collect()]
        order = lambda r: r["user_id"]
        assert sorted(got, key=order) == sorted(expected, key=order)


def test_more_days_bring_more_players(spark, odd):
    found = sorted(model_studies.early_prediction_job(spark, odd, install_date="2026-04-01").collect())
    assert [r["days_seen"] for r in found] == list(range(1, 8))
    players = [r["train_players"] for r in found]
    assert players == sorted(players) and players[0] > 0
