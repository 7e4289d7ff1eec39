"""Relational statements of the model-input and scoring jobs, for checking the
Spark jobs with an independent engine over the same tables."""

from __future__ import annotations

from retainlab.plans.build_sql import K5, ON_MARCH_15, WORD_TREK_EN, report_sql

_PREPARED = """SELECT user_id, app_name, platform, puzzle_language, install_date,
       coalesce(first_nation, 'unknown') AS first_nation, coalesce(level_max, 0) AS level_max,
       load_days, challenge_gids, challenge_games, coalesce(coin_after, 200) AS coin_after,
       enjoy_status, first_iap_date, retention_ts, retention_predict,
       (CASE WHEN enjoy_status IS NULL THEN -1 WHEN enjoy_status = 'enjoy-yes' THEN 1 ELSE 0 END)::INTEGER AS enjoy_status_m,
       (first_iap_date IS NOT NULL)::INTEGER AS iap_status_m,
       (retention_ts IS NOT NULL)::INTEGER AS retention_status_m
FROM report"""


def _over_prepared(select: str, member_filter: str = WORD_TREK_EN) -> str:
    body = report_sql(member_filter, "SELECT 1")
    head, _ = body.rsplit("\nSELECT 1", 1)
    return f"{head},\nprepared AS ({_PREPARED})\n{select}"


# Prepared word_trek / En rows.
PREPARE_FEATURES_SQL = _over_prepared("SELECT * FROM prepared")
# Features in model order and the label.
ASSEMBLE_FEATURES_SQL = _over_prepared(
    f"""SELECT {K5}, [level_max::DOUBLE, load_days::DOUBLE, challenge_gids::DOUBLE, challenge_games::DOUBLE,
       coin_after::DOUBLE, enjoy_status_m::DOUBLE, iap_status_m::DOUBLE] AS features,
       retention_status_m AS label FROM prepared"""
)
# The stand-in tree: returns when active on five or more of the first seven days.
_FIXED = "(CASE WHEN load_days <= 4.5 THEN 0 ELSE 1 END)::INTEGER"
TREE_PREDICT_SQL = _over_prepared(f"SELECT *, {_FIXED} AS retention_predict_m FROM prepared")
PREDICTION_SUMMARY_SQL = _over_prepared(
    f"""SELECT install_date, {_FIXED} AS retention_predict, app_name, platform, puzzle_language, count(*) AS n
FROM prepared GROUP BY ALL"""
)
CONFUSION_MATRIX_SQL = _over_prepared(
    f"""SELECT d.install_date, c.actual, c.predicted, count(p.install_date) AS n
FROM (SELECT DISTINCT install_date FROM prepared) d
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted)
LEFT JOIN prepared p ON p.install_date = d.install_date AND p.retention_status_m = c.actual
 AND {_FIXED.replace('load_days', 'p.load_days')} = c.predicted
GROUP BY ALL"""
)


def _auc(score: str) -> str:
    """Mann-Whitney form: rank sum of positives with averaged ranks for ties."""
    return _over_prepared(
        f"""SELECT install_date, count_if(retention_status_m = 1)::BIGINT AS positives,
       count_if(retention_status_m = 0)::BIGINT AS negatives,
       CASE WHEN count_if(retention_status_m = 1) = 0 OR count_if(retention_status_m = 0) = 0 THEN NULL
            ELSE (sum(CASE WHEN retention_status_m = 1 THEN r END)
                  - count_if(retention_status_m = 1) * (count_if(retention_status_m = 1) + 1) / 2.0)
                 / (count_if(retention_status_m = 1) * count_if(retention_status_m = 0))::DOUBLE END AS auc
FROM (SELECT *, rank() OVER (PARTITION BY install_date ORDER BY {score})
             + (count(*) OVER (PARTITION BY install_date, {score}) - 1) / 2.0 AS r FROM prepared)
GROUP BY ALL"""
    )


# Exact AUC of active days per install date.
ROC_AUC_SQL = _auc("load_days")
# Exact AUC of the last balance (the binned estimate must lie within 0.01 of it).
COIN_AUC_SQL = _auc("coin_after")

_COUNTS = f"""count_if(retention_status_m = 0 AND {_FIXED} = 0)::BIGINT AS tn,
       count_if(retention_status_m = 0 AND {_FIXED} = 1)::BIGINT AS fp,
       count_if(retention_status_m = 1 AND {_FIXED} = 0)::BIGINT AS fn,
       count_if(retention_status_m = 1 AND {_FIXED} = 1)::BIGINT AS tp"""
_RATES = """round_even(CASE WHEN tn + fp + fn + tp = 0 THEN NULL ELSE (tn + tp) / (tn + fp + fn + tp)::DOUBLE END, 4) AS accuracy,
       round_even(CASE WHEN tn + fn = 0 THEN NULL ELSE fn / (tn + fn)::DOUBLE END, 4) AS false_omission_rate"""

# Fixed-tree scores of the 2026-03-15 cohort.
PREDICT_AND_SCORE_SQL = _over_prepared(
    f"""SELECT DATE '2026-03-15' AS install_date, tn, fp, fn, tp, {_RATES}
FROM (SELECT {_COUNTS} FROM prepared)""",
    WORD_TREK_EN + ON_MARCH_15,
)
# Fixed-tree scores and gate per install date.
SCORE_COHORTS_SQL = _over_prepared(
    f"""SELECT *, coalesce(accuracy >= 0.8 AND false_omission_rate <= 0.2, false) AS gate_passed
FROM (SELECT install_date, tn, fp, fn, tp, {_RATES}
      FROM (SELECT install_date, {_COUNTS} FROM prepared GROUP BY ALL))"""
)
# Mean features and flag shares per install date.
FEATURE_PROFILE_BY_COHORT_SQL = _over_prepared(
    """SELECT install_date, count(*) AS n, avg(level_max) AS avg_level_max, avg(load_days) AS avg_load_days,
       avg(challenge_gids) AS avg_challenge_gids, avg(challenge_games) AS avg_challenge_games,
       avg(coin_after) AS avg_coin_after, avg((enjoy_status_m = 1)::INTEGER) AS share_enjoy_yes,
       avg(iap_status_m) AS share_iap, avg(retention_status_m) AS share_retained
FROM prepared GROUP BY ALL"""
)
# Stage per install date for run date 2026-04-10.
COHORT_MATURITY_SQL = """
SELECT install_date, (DATE '2026-04-10' - install_date)::INTEGER AS age,
       CASE WHEN DATE '2026-04-10' - install_date <= 7 THEN 'skip'
            WHEN DATE '2026-04-10' - install_date <= 14 THEN 'predict' ELSE 'score' END AS stage
FROM (SELECT DISTINCT install_date FROM player_install_date
      WHERE app_name = 'word_trek' AND puzzle_language = 'En' AND install_date IS NOT NULL)"""
# Stored report rows of the 56 install dates before 2026-04-20.
SCAN_TRAINING_WINDOW_SQL = report_sql(
    WORD_TREK_EN + " AND i.install_date BETWEEN DATE '2026-02-23' AND DATE '2026-04-19'"
)
