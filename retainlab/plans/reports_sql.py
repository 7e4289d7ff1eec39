"""Relational statements of the cohort reports, for checking the Spark jobs
with an independent engine over the same tables."""

from __future__ import annotations

from retainlab.plans.build_sql import K5, MATCH, MEMBERS_CTE, OBSERVATION_EXTRACTS, RETURN_EXTRACTS, WORD_TREK_EN, members_sql, report_sql

LOGS = ["play_levels", "challenge_play_levels", "coin_gains", "coin_costs", "item_use", "reward_videos", "sys_new_taps"]

# Every row of every log, tagged with its log name.
ALL_LOG_ROWS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS log, user_id, app_name, platform, puzzle_language, ts, recv_ts FROM {t}" for t in LOGS
)

# Return rate per install date, app, platform and language.
RETENTION_RATES_BY_COHORT_SQL = report_sql(
    "",
    """SELECT install_date, app_name, platform, puzzle_language, count(*) AS players,
       count(retention_ts) AS retained, count(retention_ts) / count(*)::DOUBLE AS retention_rate
FROM report GROUP BY ALL""",
)

# Purchase flags that leak from after week one, per install date.
IAP_LEAKAGE_CHECK_SQL = report_sql(
    WORD_TREK_EN,
    """SELECT install_date, count(*) AS n, count(first_iap_date) AS with_iap,
       sum(CASE WHEN first_iap_date > install_date + 6 THEN 1 ELSE 0 END)::BIGINT AS iap_after_window,
       sum(CASE WHEN first_iap_date < install_date THEN 1 ELSE 0 END)::BIGINT AS iap_before_install
FROM report GROUP BY ALL""",
)

# Report rows per install date and app, language En.
COHORT_SIZES_SQL = report_sql(
    "",
    "SELECT install_date, app_name, count(*) AS n FROM report WHERE puzzle_language = 'En' GROUP BY ALL",
)

# Active members per install date and day offset 0..13, zeros included.
COHORT_ACTIVITY_CURVE_SQL = (
    "WITH "
    + MEMBERS_CTE.format(member_filter=WORD_TREK_EN)
    + f""",
act AS (
  SELECT DISTINCT m.user_id, m.app_name, m.platform, m.puzzle_language, m.install_date,
         date_diff('day', m.install_date, CAST(e.ts AS DATE)) AS d
  FROM ({ALL_LOG_ROWS}) e JOIN members m ON {MATCH}
  WHERE date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 0 AND 13
),
sizes AS (SELECT install_date, count(*) AS cohort_size FROM members GROUP BY ALL),
grid AS (SELECT install_date, cohort_size, unnest(range(0, 14)) AS day_offset FROM sizes)
SELECT g.install_date, g.day_offset::INTEGER AS day_offset, g.cohort_size, count(a.user_id) AS active,
       count(a.user_id) / g.cohort_size::DOUBLE AS active_share
FROM grid g LEFT JOIN act a ON a.install_date = g.install_date AND a.d = g.day_offset
GROUP BY g.install_date, g.day_offset, g.cohort_size"""
)

# Rows, distinct rows, exact repeats and resends per log.
DUPLICATE_EVENT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS log, r.n AS rows, d.n AS distinct_rows, r.n - d.n AS exact_repeats, d.n - s.n AS resends
FROM (SELECT count(*) AS n FROM {t}) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (recv_ts) FROM {t})) s"""
    for t in LOGS
)

# Rows whose language text starts with a member's language but is longer.
LANGUAGE_MISMATCH_REPORT_SQL = (
    "WITH "
    + MEMBERS_CTE.format(member_filter="")
    + f"""
SELECT e.log, m.puzzle_language AS member_language, e.puzzle_language AS event_language, count(*) AS n
FROM ({ALL_LOG_ROWS}) e JOIN members m
  ON e.user_id = m.user_id AND e.app_name = m.app_name AND e.platform = m.platform
 AND left(e.puzzle_language, 2) = m.puzzle_language
WHERE e.puzzle_language <> m.puzzle_language
  AND date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 0 AND 13
GROUP BY ALL"""
)

_FULL = report_sql(WORD_TREK_EN)
_EARLY = report_sql(WORD_TREK_EN, event_filter="AND e.recv_ts <= CAST(m.install_date + 14 AS TIMESTAMP)")
_COLS = ["first_nation", "level_max", "load_days", "challenge_gids", "challenge_games", "coin_after",
         "enjoy_status", "first_iap_date", "retention_ts", "retention_predict"]
_SAME = " AND ".join(f"f.{c} IS NOT DISTINCT FROM e.{c}" for c in _COLS)
_ON = " AND ".join(f"f.{c} = e.{c}" for c in K5.split(", "))

# Late rows per cohort and the report rows and labels they change.
LATE_EVENTS_BY_COHORT_SQL = f"""
WITH f AS ({_FULL}),
e AS ({_EARLY}),
mem AS ({members_sql(WORD_TREK_EN)}),
late AS (
  SELECT m.install_date, count(*) AS late_rows
  FROM ({ALL_LOG_ROWS}) e JOIN mem m ON {MATCH}
  WHERE date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 0 AND 13
    AND e.recv_ts > CAST(m.install_date + 14 AS TIMESTAMP)
  GROUP BY ALL
),
diff AS (
  SELECT coalesce(f.install_date, e.install_date) AS install_date,
         count_if(f.user_id IS NULL OR e.user_id IS NULL OR NOT ({_SAME})) AS changed_rows,
         count_if((f.retention_ts IS NULL) <> (e.retention_ts IS NULL)) AS labels_flipped
  FROM f FULL OUTER JOIN e ON {_ON}
  GROUP BY ALL
)
SELECT d.install_date, coalesce(l.late_rows, 0)::BIGINT AS late_rows,
       coalesce(x.changed_rows, 0)::BIGINT AS changed_rows, coalesce(x.labels_flipped, 0)::BIGINT AS labels_flipped
FROM (SELECT DISTINCT install_date FROM mem) d
LEFT JOIN late l USING (install_date)
LEFT JOIN diff x USING (install_date)"""

# Return rate per install date, app, language and normalised country.
RETENTION_BY_NATION_SQL = report_sql(
    "",
    """SELECT install_date, app_name, puzzle_language, coalesce(upper(trim(first_nation)), 'UNKNOWN') AS nation,
       count(*) AS players, count(retention_ts) AS retained, count(retention_ts) / count(*)::DOUBLE AS retention_rate
FROM report GROUP BY ALL""",
)

# Rows per log and arrival delay in days.
ARRIVAL_DELAY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS log, date_diff('day', CAST(ts AS DATE), CAST(recv_ts AS DATE))::INTEGER AS delay_days, count(*) AS n
FROM {t} GROUP BY ALL"""
    for t in LOGS
)


def _one_window(n: int) -> str:
    """Players, returns and active days for a window of ``n`` days, in steps."""
    match = MATCH + f"\n   AND date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN"
    member = "m.user_id, m.app_name, m.platform, m.puzzle_language, m.install_date"
    return f"""
SELECT o.app_name, o.puzzle_language, {n} AS window_days, o.load_days, r.user_id IS NOT NULL AS retained
FROM (SELECT {member}, count(DISTINCT CAST(e.ts AS DATE)) AS load_days
      FROM observed e JOIN members m ON {match} 0 AND {n - 1} GROUP BY ALL) o
LEFT JOIN (SELECT DISTINCT {member} FROM later e JOIN members m ON {match} {n} AND {2 * n - 1}) r
  USING ({K5})"""


WINDOW_LENGTH_COMPARISON_SQL = f"""
WITH {MEMBERS_CTE.format(member_filter="")},
observed AS ({OBSERVATION_EXTRACTS}),
later AS ({RETURN_EXTRACTS}),
rows_ AS ({" UNION ALL ".join(map(_one_window, range(1, 15)))}),
per_score AS (
  SELECT app_name, puzzle_language, window_days, load_days, count_if(retained) AS pos, count_if(NOT retained) AS neg
  FROM rows_ GROUP BY ALL
),
pairs AS (
  SELECT a.app_name, a.puzzle_language, a.window_days,
         sum(a.pos * b.neg * CASE WHEN a.load_days > b.load_days THEN 1.0 WHEN a.load_days = b.load_days THEN 0.5 ELSE 0 END)::DOUBLE AS won
  FROM per_score a JOIN per_score b USING (app_name, puzzle_language, window_days) GROUP BY ALL
)
SELECT app_name, puzzle_language, window_days::INTEGER AS window_days, (sum(pos) + sum(neg))::BIGINT AS players, sum(pos)::BIGINT AS retained,
       sum(pos)::DOUBLE / (sum(pos) + sum(neg))::DOUBLE AS retention_rate,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN any_value(won) / (sum(pos) * sum(neg))::DOUBLE END AS auc
FROM per_score JOIN pairs USING (app_name, puzzle_language, window_days) GROUP BY ALL"""
