"""Relational statement of the landing counts, for checking the Spark job."""

from __future__ import annotations

from retainlab.plans.reports_sql import LOGS

_NULLS = "user_id IS NULL OR app_name IS NULL OR platform IS NULL OR puzzle_language IS NULL OR ts IS NULL"

# Rows read, quarantined, dropped as repeats and kept per log.
INGEST_EVENT_LOGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS log, r.n AS rows_read, q.n AS rows_quarantined, r.n - q.n - k.n AS duplicates_dropped, k.n AS rows_kept
FROM (SELECT count(*) AS n FROM {t}) r,
     (SELECT count(*) AS n FROM {t} WHERE {_NULLS}) q,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t} WHERE NOT ({_NULLS}))) k"""
    for t in LOGS
)
