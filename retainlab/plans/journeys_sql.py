"""Relational statements of the reports on what players do."""

from __future__ import annotations

from retainlab.plans.build_sql import K5, report_sql
from retainlab.plans.reports_sql import ALL_LOG_ROWS, LOGS

_DISTINCT_EVENTS = "\nUNION ALL ".join(
    f"SELECT user_id, app_name, ts, {int(t == 'play_levels')} AS level_play FROM (SELECT DISTINCT * EXCLUDE (recv_ts) FROM {t})" for t in LOGS
)

# Each player's events cut where more than 30 minutes pass.
PLAYER_SESSIONS_SQL = f"""
WITH cuts AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INTEGER AS opens
  FROM ({_DISTINCT_EVENTS}) WINDOW w AS (PARTITION BY user_id, app_name ORDER BY ts)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, app_name ORDER BY ts ROWS UNBOUNDED PRECEDING)::INTEGER AS session_number FROM cuts
)
SELECT user_id, app_name, max(session_number) AS session_number, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, sum(level_play)::BIGINT AS level_plays
FROM numbered GROUP BY user_id, app_name, numbered.session_number"""

_PLAYS = "FROM obs WHERE type = 'play_level' AND level IS NOT NULL"

# Players per level, and those whose first week ended there without a return.
LEVEL_DROPOFF_SQL = report_sql(
    "",
    f"""SELECT p.app_name, p.puzzle_language, p.level, sum(p.n)::BIGINT AS plays, count(*) AS players,
       count_if(e.level = p.level)::BIGINT AS ended, count_if(e.level = p.level AND r.retention_ts IS NULL)::BIGINT AS lost,
       count_if(e.level = p.level AND r.retention_ts IS NULL) / count(*)::DOUBLE AS lost_share
FROM (SELECT {K5}, level, count(*) AS n {_PLAYS} GROUP BY ALL) p
JOIN (SELECT {K5}, level {_PLAYS} QUALIFY row_number() OVER (PARTITION BY {K5} ORDER BY ts DESC, level DESC) = 1) e USING ({K5})
JOIN report r USING ({K5})
GROUP BY p.app_name, p.puzzle_language, p.level""",
)

# Lost players by other app used in their second week.
MOVES_BETWEEN_APPS_SQL = report_sql(
    "",
    f"""SELECT r.app_name, a.other_app, count(*) AS lost_players,
       count_if(EXISTS (SELECT 1 FROM ({ALL_LOG_ROWS}) e WHERE e.user_id = r.user_id AND e.app_name = a.other_app
                        AND CAST(e.ts AS DATE) BETWEEN r.install_date + 7 AND r.install_date + 13))::BIGINT AS active_in_other
FROM report r JOIN (SELECT DISTINCT app_name AS other_app FROM ({ALL_LOG_ROWS})) a ON a.other_app <> r.app_name
WHERE r.retention_ts IS NULL GROUP BY r.app_name, a.other_app""",
)
