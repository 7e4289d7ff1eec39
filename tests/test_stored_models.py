"""Models trained from stored report rows, against plain Python over the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from retainlab.operators import tree as tree_ops
from retainlab.plans import modeling, stored_models
from retainlab.plans.registry import ModelRegistry, seed_bootstrap
from retainlab.plans.storage import ReportStore
from retainlab.schemas import FEATURES, REPORT

R = dt.date(2026, 4, 20)


def report_rows(pairs, first, days, per_day, seed=3):
    """Made-up report rows: active players come back more often."""
    rng, rows = random.Random(seed), []
    for app, language in pairs:
        for d in range(days):
            for k in range(per_day):
                active = rng.randint(1, 7)
                back = dt.datetime.combine(first + dt.timedelta(days=d + 8), dt.time(9)) if rng.random() < active / 8 else None
                rows.append((len(rows), app, rng.choice(["ios", "googleplay"]), language, first + dt.timedelta(days=d), "US", rng.randint(1, 30), active,
                             0, 0, rng.choice([None, 150, 260]), None, None, back, None))
    return rows


def classify(tree, x):
    node = tree[1]
    while node.feature is not None:
        node = tree[2 * node.node_id + (x[node.feature] > node.threshold)]
    return node


def features_of(r):
    return [r["level_max"] or 0, r["load_days"], r["challenge_gids"], r["challenge_games"], 200 if r["coin_after"] is None else r["coin_after"], -1, 0]


def test_open_cohorts_get_the_prediction_of_their_own_tree(spark, scratch_dir):
    pairs = [("word_trek", "En"), ("letter_loop", "De")]
    rows = report_rows(pairs, R - dt.timedelta(days=40), 40, 3) + report_rows([("letter_loop", "Fr")], R - dt.timedelta(days=9), 1, 2, seed=4)
    store, registry = ReportStore(spark, scratch_dir + "/report"), ModelRegistry(spark, scratch_dir + "/models")
    store.replace_slices(spark.createDataFrame(rows, REPORT), [])
    report = {(r["app_name"], r["puzzle_language"], r["install_date"]): r for r in stored_models.predict_open_cohorts(store, registry, R).collect()}
    assert len(report) == 2 * 7 + 1
    alone = report["letter_loop", "Fr", R - dt.timedelta(days=9)]
    assert (alone["training_rows_read"], alone["rows_built"], alone["rows_predicted"]) == (0, 2, 0)
    assert {r["training_rows_read"] for k, r in report.items() if k[1] != "Fr"} == {26 * 3}
    assert registry.entries().count() == 2
    stored = store.read().collect()
    for app, language in pairs:
        entry, tree = registry.latest(app, language)
        assert (entry["train_start"], entry["train_end"]) == (R - dt.timedelta(days=70), R - dt.timedelta(days=15))
        for r in stored:
            if (r["app_name"], r["puzzle_language"]) == (app, language):
                is_open = 8 <= (R - r["install_date"]).days <= 14
                assert r["retention_predict"] == (classify(tree, features_of(r)).prediction if is_open else None)
    assert len(stored) == len(rows)


def test_stored_slices_keep_their_order(spark, scratch_dir):
    store = ReportStore(spark, scratch_dir + "/report")
    rows = spark.createDataFrame(report_rows([("word_trek", "En")], R, 2, 60), REPORT).orderBy(F.rand(5))
    store.replace_slices(rows, [])
    store.replace_slice(rows.where(F.col("install_date") == F.lit(R)), R, "word_trek", "En")
    store.merge_predictions(rows.withColumn("retention_predict", F.lit(1)))
    for day in (R, R + dt.timedelta(days=1)):
        files = store.read().where(F.col("install_date") == F.lit(day)).select("platform", "user_id", F.input_file_name().alias("file")).collect()
        for file in {r["file"] for r in files}:
            order = [(r["platform"], r["user_id"]) for r in files if r["file"] == file]
            assert order == sorted(order)


def test_a_new_tree_scores_only_later_cohorts(spark, scratch_dir):
    rows = report_rows([("word_trek", "En")], R, 25, 4)
    registry = ModelRegistry(spark, scratch_dir + "/models")
    seed_bootstrap(registry, "word_trek", "En")
    found = stored_models.score_with_registered_models(spark.createDataFrame(rows, REPORT), registry, app="word_trek", language="En").collect()
    trees = {r["model_name"]: registry.load(r["model_id"]) for r in registry.entries().collect()}
    by_date, in_force = {}, "bootstrap"
    for row in rows:
        by_date.setdefault(row[4], []).append(dict(zip(REPORT.fieldNames(), row)))
    assert [r["install_date"] for r in found] == sorted(by_date)
    for r in found:
        d = r["install_date"]
        assert r["scoring_date"] == d + dt.timedelta(days=15)
        assert r["model_name"] == (None if in_force == "bootstrap" else in_force)
        cells = {(a, p): 0 for a in (0, 1) for p in (0, 1)}
        for x in by_date[d]:
            cells[int(x["retention_ts"] is not None), classify(trees[in_force], features_of(x)).prediction] += 1
        assert (r["tn"], r["fp"], r["fn"], r["tp"]) == tuple(cells[k] for k in ((0, 0), (0, 1), (1, 0), (1, 1)))
        if not r["gate_passed"] and d > R:
            in_force = f"{d - dt.timedelta(days=1)}(56)"
    assert {r["model_name"] for r in found if r["model_name"]} <= set(trees)


def test_each_row_lies_in_the_bounds_of_one_leaf(spark):
    rng = random.Random(6)
    data = [(k, [float(rng.randint(0, 6)) for _ in FEATURES], rng.randint(0, 1)) for k in range(300)]
    rows = spark.createDataFrame(data, "user_id long, features array<double>, label int")
    tree = tree_ops.grow(rows.where("user_id < 200"), max_depth=4)[0]
    groups = modeling.leaf_return_rates(spark, tree, rows.where("user_id >= 200")).collect()
    held = {r["node_id"]: [] for r in groups}
    for k, x, label in data:
        inside = [r["node_id"] for r in groups
                  if all((low is None or v > low) and (high is None or v <= high) for v, low, high in zip(x, r["lower"], r["upper"]))]
        assert inside == [classify(tree, x).node_id]
        held[inside[0]].append((k, label))
    for r in groups:
        for part, (players, returned, rate) in ((lambda k: k < 200, ("train_players", "train_returned", "train_rate")), (lambda k: k >= 200, ("later_players", "later_returned", "later_rate"))):
            labels = [label for k, label in held[r["node_id"]] if part(k)]
            assert (r[players], r[returned]) == (len(labels), sum(labels))
            assert r[rate] == (sum(labels) / len(labels) if labels else None)
