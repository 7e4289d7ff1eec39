"""Relational statements of the report build, written step by step (cohort,
per-log extracts, distinct union, window functions, left joins), for checking
the fused Spark plan with an independent engine over the same tables."""

from __future__ import annotations

# Clean installs: identical repeats collapse, keys with differing rows drop out.
MEMBERS_CTE = """
inst AS (SELECT DISTINCT * FROM player_install_date),
inst_ok AS (
  SELECT user_id, app_name, platform, puzzle_language, install_date
  FROM inst GROUP BY ALL HAVING count(*) = 1
),
members AS (
  SELECT i.user_id, i.app_name, i.platform, i.puzzle_language, i.install_date,
         i.first_nation, i.first_iap_date
  FROM inst i
  JOIN inst_ok o ON i.user_id = o.user_id AND i.app_name = o.app_name
   AND i.platform = o.platform AND i.puzzle_language = o.puzzle_language
   AND i.install_date = o.install_date
  WHERE i.platform IN ('googleplay', 'ios') AND i.bias = 'true' {member_filter}
)"""

# Week-one extracts of the eight event kinds in the common shape.
OBSERVATION_EXTRACTS = """
SELECT user_id, app_name, platform, puzzle_language, ts, level,
       NULL::VARCHAR AS challenge_date, coin_after, NULL::VARCHAR AS name, 'play_level' AS type, recv_ts
FROM play_levels
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts,
       CASE WHEN level IS NOT NULL THEN level ELSE challenge_level END, challenge_date,
       NULL::INTEGER, NULL::VARCHAR, 'challege_play_level', recv_ts
FROM challenge_play_levels
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, coin_before + coin_award, NULL, 'coin_gain', recv_ts
FROM coin_gains
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, coin_before - cost, NULL, 'coin_cost', recv_ts
FROM coin_costs
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, NULL, NULL, 'item_use_hint', recv_ts
FROM item_use WHERE item_type = 'hint'
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, NULL, NULL, 'item_use_videohint', recv_ts
FROM item_use WHERE item_type = 'video_hint'
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, NULL, NULL, 'reward_video', recv_ts
FROM reward_videos WHERE slot IN ('coin', 'hint')
UNION ALL
SELECT user_id, app_name, platform, puzzle_language, ts, level, NULL, NULL, name, 'sys_new_tap', recv_ts
FROM sys_new_taps WHERE contains(name, 'enjoy')"""

# Second-week activity per log: any row, except the video and tap filters.
RETURN_EXTRACTS = """
SELECT 'play_levels' AS source, user_id, app_name, platform, puzzle_language, ts, recv_ts FROM play_levels
UNION ALL SELECT 'challenge_play_levels', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM challenge_play_levels
UNION ALL SELECT 'coin_gains', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM coin_gains
UNION ALL SELECT 'coin_costs', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM coin_costs
UNION ALL SELECT 'item_use', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM item_use
UNION ALL SELECT 'reward_videos', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM reward_videos
  WHERE slot IN ('coin', 'hint')
UNION ALL SELECT 'sys_new_taps', user_id, app_name, platform, puzzle_language, ts, recv_ts FROM sys_new_taps
  WHERE contains(name, 'enjoy')"""

MATCH = """e.user_id = m.user_id AND e.app_name = m.app_name AND e.platform = m.platform
   AND e.puzzle_language = m.puzzle_language"""

OBSERVED_CTE = """
obs AS (
  SELECT DISTINCT m.user_id, m.app_name, m.platform, m.puzzle_language, e.ts, e.level,
         e.challenge_date, e.coin_after, e.name, m.install_date, m.first_nation,
         m.first_iap_date, e.type
  FROM ({extracts}) e JOIN members m ON {match}
  WHERE date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 0 AND 6 {event_filter}
)"""

RETURNS_CTE = """
returns_by_source AS (
  SELECT m.user_id, m.app_name, m.platform, m.puzzle_language, m.install_date, e.source,
         'true' AS retention_status, min(e.ts) AS retention_ts
  FROM ({extracts}) e JOIN members m ON {match}
  WHERE date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 7 AND 13 {event_filter}
  GROUP BY ALL
),
returns AS (
  SELECT user_id, app_name, platform, puzzle_language, install_date, min(retention_ts) AS retention_ts
  FROM returns_by_source GROUP BY ALL
)"""

K5 = "user_id, app_name, platform, puzzle_language, install_date"

REPORT_CTE = f"""
aggs AS (
  SELECT {K5}, first_nation, first_iap_date,
         max(CASE WHEN type = 'play_level' THEN level END) AS level_max,
         count(DISTINCT CAST(ts AS DATE)) AS load_days,
         count(DISTINCT challenge_date) AS challenge_gids,
         count(challenge_date) AS challenge_games
  FROM obs GROUP BY ALL
),
coin AS (
  SELECT {K5}, coin_after FROM (
    SELECT {K5}, coin_after,
           row_number() OVER (PARTITION BY {K5} ORDER BY ts DESC, coin_after DESC) AS rn
    FROM obs WHERE coin_after IS NOT NULL) WHERE rn = 1
),
tap AS (
  SELECT {K5}, name FROM (
    SELECT {K5}, name,
           row_number() OVER (PARTITION BY {K5} ORDER BY ts DESC, name DESC) AS rn
    FROM obs WHERE name IS NOT NULL) WHERE rn = 1
),
report AS (
  SELECT a.user_id, a.app_name, a.platform, a.puzzle_language, a.install_date, a.first_nation,
         a.level_max, a.load_days, a.challenge_gids, a.challenge_games, c.coin_after,
         t.name AS enjoy_status, a.first_iap_date, r.retention_ts,
         NULL::INTEGER AS retention_predict
  FROM aggs a
  LEFT JOIN coin c USING ({K5})
  LEFT JOIN tap t USING ({K5})
  LEFT JOIN returns r USING ({K5})
)"""


def report_sql(member_filter: str = "", select: str = "SELECT * FROM report", event_filter: str = "") -> str:
    """The whole statement: members narrowed by ``member_filter`` (over ``i``),
    event rows by ``event_filter`` (over ``e`` and ``m``), then ``select``."""
    return (
        "WITH "
        + MEMBERS_CTE.format(member_filter=member_filter)
        + ","
        + OBSERVED_CTE.format(extracts=OBSERVATION_EXTRACTS, match=MATCH, event_filter=event_filter)
        + ","
        + RETURNS_CTE.format(extracts=RETURN_EXTRACTS, match=MATCH, event_filter=event_filter)
        + ","
        + REPORT_CTE
        + "\n"
        + select
    )


def members_sql(member_filter: str = "") -> str:
    """Only the cohort members."""
    return "WITH " + MEMBERS_CTE.format(member_filter=member_filter) + "\nSELECT * FROM members"


WORD_TREK_EN = "AND i.app_name = 'word_trek' AND i.puzzle_language = 'En'"
ON_MARCH_15 = " AND i.install_date = DATE '2026-03-15'"

# Report rows of every cohort.
COHORT_BUILD_ALL_SQL = report_sql()
# Report rows of the word_trek / En cohort installed on 2026-03-15.
RETENTION_TABLE_SQL = report_sql(WORD_TREK_EN + ON_MARCH_15)
# Report rows of every word_trek / En cohort.
WORD_TREK_EN_REPORT_SQL = report_sql(WORD_TREK_EN)
# The word_trek / En members installed on 2026-03-15.
COHORT_SELECT_SQL = (
    "SELECT user_id, app_name, platform, puzzle_language, install_date, first_nation, first_iap_date FROM ("
    + members_sql(WORD_TREK_EN + ON_MARCH_15)
    + ")"
)

_NORMALISED = """SELECT m.user_id, m.app_name, m.platform, m.puzzle_language, e.ts, e.level, e.challenge_date,
       e.coin_after, e.name, m.install_date, m.first_nation, m.first_iap_date, e.type"""


def _week_one_of_type(type_: str) -> str:
    return (
        "WITH " + MEMBERS_CTE.format(member_filter=WORD_TREK_EN) + "\n"
        + _NORMALISED
        + f"\nFROM ({OBSERVATION_EXTRACTS}) e JOIN members m ON {MATCH}\n"
        + "WHERE date_diff('day', m.install_date, CAST(e.ts AS DATE)) BETWEEN 0 AND 6"
        + f" AND e.type = '{type_}'"
    )


# Week-one events of each type (repeats kept), every word_trek / En cohort.
EVENTS_PLAY_LEVEL_SQL = _week_one_of_type("play_level")
EVENTS_CHALLENGE_SQL = _week_one_of_type("challege_play_level")
EVENTS_COIN_GAIN_SQL = _week_one_of_type("coin_gain")
EVENTS_COIN_COST_SQL = _week_one_of_type("coin_cost")
EVENTS_HINT_SQL = _week_one_of_type("item_use_hint")
EVENTS_VIDEO_HINT_SQL = _week_one_of_type("item_use_videohint")
EVENTS_REWARD_VIDEO_SQL = _week_one_of_type("reward_video")
EVENTS_ENJOY_TAP_SQL = _week_one_of_type("sys_new_tap")
# The distinct week-one events.
UNION_EVENTS_SQL = report_sql(
    WORD_TREK_EN,
    "SELECT user_id, app_name, platform, puzzle_language, ts, level, challenge_date, coin_after, name,"
    " install_date, first_nation, first_iap_date, type FROM obs",
)
# Count features per member.
FEATURE_AGGREGATES_SQL = report_sql(
    WORD_TREK_EN,
    f"SELECT {K5}, first_nation, level_max, load_days, challenge_gids, challenge_games FROM report",
)
# Last balance, last rating answer and purchase date per member.
LAST_STATE_SQL = report_sql(WORD_TREK_EN, f"SELECT {K5}, coin_after, enjoy_status, first_iap_date FROM report")
# Earliest second-week activity per member and log.
FIRST_RETURN_BY_SOURCE_SQL = report_sql(
    WORD_TREK_EN, f"SELECT {K5}, source, retention_status, retention_ts FROM returns_by_source"
)
# Earliest second-week activity per member.
FIRST_RETURN_SQL = report_sql(WORD_TREK_EN, "SELECT * FROM returns")
# play_levels rows of word_trek on the store platforms from 2026-03-15 on.
EVENT_PREFILTER_SQL = """SELECT * FROM play_levels
WHERE app_name = 'word_trek' AND platform IN ('googleplay', 'ios') AND CAST(ts AS DATE) >= DATE '2026-03-15'"""
# Install groups with more than one row, repeat or conflict.
INSTALL_VALIDATION_SQL = """
WITH g AS (
  SELECT user_id, app_name, platform, puzzle_language, install_date, count(*) AS n_rows
  FROM player_install_date GROUP BY ALL HAVING count(*) > 1
),
d AS (
  SELECT user_id, app_name, platform, puzzle_language, install_date, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM player_install_date) GROUP BY ALL
)
SELECT g.user_id, g.app_name, g.platform, g.puzzle_language, g.install_date, g.n_rows, d.n_distinct,
       CASE WHEN d.n_distinct = 1 THEN 'repeat' ELSE 'conflict' END AS status
FROM g JOIN d
  ON g.user_id IS NOT DISTINCT FROM d.user_id AND g.app_name IS NOT DISTINCT FROM d.app_name
 AND g.platform IS NOT DISTINCT FROM d.platform
 AND g.puzzle_language IS NOT DISTINCT FROM d.puzzle_language
 AND g.install_date IS NOT DISTINCT FROM d.install_date"""
# Clean install rows: groups whose rows are all identical, once each.
CLEAN_INSTALLS_SQL = f"""
SELECT * EXCLUDE (c) FROM (
  SELECT *, count(*) OVER (PARTITION BY {K5}) AS c FROM (SELECT DISTINCT * FROM player_install_date)
) WHERE c = 1"""
