import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from retainlab.operators import metrics
from retainlab.plans import modeling, modeling_sql


def _cells(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "actual int, predicted int")


@pytest.mark.parametrize(
    "cells,acc,fomr,gate",
    [
        ((4, 1, 1, 4), 0.8, 0.2, True),
        ((31, 0, 1, 0), 0.9688, 0.0312, True),
        ((0, 3, 0, 5), 0.625, None, False),
        ((0, 0, 0, 0), None, None, False),
    ],
)
def test_rates_round_half_even_and_gate(spark, cells, acc, fomr, gate):
    c = metrics.confusion_counts(_cells(spark, *cells), [], "actual", "predicted")
    r = metrics.with_gate(metrics.score_rates(c)).first()
    assert (r.tn, r.fp, r.fn, r.tp) == cells
    assert r.accuracy == acc and r.false_omission_rate == fomr and r.gate_passed is gate


def test_auc_equals_pair_count(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 6), rnd.randint(0, 1)) for g in range(4) for _ in range(50)]
    df = spark.createDataFrame(rows, "g int, s int, y int")
    got = {r.g: r.auc for r in metrics.roc_auc(df, ["g"], "s", "y").collect()}
    for g in range(4):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(pairs / (len(pos) * len(neg)))


def test_binned_auc_within_stated_error(spark, sf001):
    approx = {r.install_date: r for r in modeling.approx_roc_auc_job(spark, sf001).collect()}
    _, exact = duck_rows(modeling_sql.COIN_AUC_SQL, sf001)
    assert len(exact) == len(approx)
    for d, p, n, auc in exact:
        a = approx[d]
        assert (a.positives, a.negatives) == (p, n)
        if auc is None:
            assert a.auc is None
        else:
            assert abs(a.auc - auc) <= 0.01


def test_binned_auc_of_groups_with_scores_far_apart(spark):
    """A small group whose scores all lie between two scores of a large one, and a group without a name."""
    rnd = random.Random(4)
    rows = [("large", float(rnd.randrange(10**6)), rnd.randint(0, 1)) for _ in range(6000)]
    # Most players of this group have one score, and the few who return lie just below it.
    rows += [("lopsided", 200.0, 0)] * 3000 + [("lopsided", 199.0 - k, 1) for k in range(5)] + [("lopsided", float(k), 0) for k in range(190)]
    for g in ("small", None):
        rows += [(g, 500_000 + y / 4 + rnd.random() / 2, y) for y in (rnd.randint(0, 1) for _ in range(1500))]
    df = spark.createDataFrame([*rows, ("small", None, 1)], "g string, s double, y int")
    exact = {r.g: r for r in metrics.roc_auc(df.where("s is not null"), ["g"], "s", "y").collect()}
    found = {r.g: r for r in metrics.approx_roc_auc(df, ["g"], "s", "y").collect()}
    assert found.keys() == exact.keys() == {"large", "lopsided", "small", None}
    for g, r in found.items():
        assert (r.positives, r.negatives) == (exact[g].positives, exact[g].negatives)
        assert abs(r.auc - exact[g].auc) <= 1 / 256


def test_quantile_cut_points_within_rank_error(spark, sf001):
    bins = modeling.feature_quantile_bins_job(spark, sf001).collect()
    rows = modeling.model_rows(modeling.training_reports(spark, sf001)).select("features").collect()
    n = len(rows)
    assert len(bins) == 7 * 31
    names = ["level_max", "load_days", "challenge_gids", "challenge_games", "coin_after", "enjoy_status_m", "iap_status_m"]
    for b in bins:
        col = [r.features[names.index(b.feature)] for r in rows]
        assert b.value in col
        below = sum(1 for v in col if v < b.value)
        upto = sum(1 for v in col if v <= b.value)
        assert below <= (b.q / 32 + 0.01) * n and upto >= (b.q / 32 - 0.01) * n


def test_confusion_cells_always_four(spark, sf001):
    assert_same_rows(modeling.confusion_matrix_job(spark, sf001), modeling_sql.CONFUSION_MATRIX_SQL, sf001)
    c = modeling.confusion_matrix_job(spark, sf001)
    assert c.groupBy("install_date").count().where(F.col("count") != 4).count() == 0
