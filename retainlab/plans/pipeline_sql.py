"""Relational statements of the stored-table workflows, for checking the Spark
jobs with an independent engine over the same tables."""

from __future__ import annotations

from retainlab.plans.build_sql import ON_MARCH_15, WORD_TREK_EN, members_sql, report_sql

# Three distinct slice builds, as the stored table holds them after the reruns.
REPLACE_COHORT_SLICE_SQL = report_sql(
    "AND i.puzzle_language = 'En' AND ((i.install_date = DATE '2026-03-15' AND i.app_name IN ('word_trek', 'word_trek_hd'))"
    " OR (i.install_date = DATE '2026-03-16' AND i.app_name = 'word_trek'))"
)
# Two stored dates, the first with the stand-in tree's predictions merged in.
WRITE_PREDICTIONS_SQL = report_sql(
    WORD_TREK_EN + " AND i.install_date IN (DATE '2026-03-15', DATE '2026-03-16')",
    """SELECT * REPLACE ((CASE WHEN install_date = DATE '2026-03-15'
                           THEN CASE WHEN load_days >= 5 THEN 1 ELSE 0 END END)::INTEGER AS retention_predict)
FROM report""",
)
# One cohort appended twice.
APPEND_REPORT_ROWS_SQL = report_sql(WORD_TREK_EN + ON_MARCH_15, "SELECT * FROM report UNION ALL SELECT * FROM report")

_FIRST = report_sql(WORD_TREK_EN, event_filter="AND e.recv_ts < CAST(m.install_date + 8 AS TIMESTAMP)")
_ALL = report_sql(WORD_TREK_EN)
# Row and label counts of the day-8 builds and of the rebuilds from all rows.
REBUILD_MATURED_COHORTS_SQL = f"""
WITH b AS ({_FIRST}), a AS ({_ALL}),
d AS (SELECT DISTINCT install_date FROM ({members_sql(WORD_TREK_EN)}) WHERE DATE '2026-05-20' - install_date > 14),
cb AS (SELECT install_date, count(*) AS n, count(retention_ts) AS r FROM b GROUP BY ALL),
ca AS (SELECT install_date, count(*) AS n, count(retention_ts) AS r FROM a GROUP BY ALL)
SELECT d.install_date, coalesce(cb.n, 0)::BIGINT AS rows_before, coalesce(ca.n, 0)::BIGINT AS rows_after,
       coalesce(cb.r, 0)::BIGINT AS retained_before, coalesce(ca.r, 0)::BIGINT AS retained_after
FROM d LEFT JOIN cb USING (install_date) LEFT JOIN ca USING (install_date)"""
# The install table exactly as stored.
READ_INSTALLS_JDBC_SQL = "SELECT * FROM player_install_date"
# Every report row of word_trek / En, with the stand-in tree's prediction and active days.
STREAM_PREDICT_CLOSED_WINDOWS_SQL = report_sql(
    WORD_TREK_EN,
    "SELECT user_id, app_name, platform, puzzle_language, install_date, load_days,"
    " (CASE WHEN load_days >= 5 THEN 1 ELSE 0 END)::INTEGER AS retention_predict FROM report",
)
