"""Feature-and-label builds over the stored tables: one cohort, or all at once.

Each ``*_job`` function takes a session and the folder holding the tables and
returns a lazy DataFrame; the keyword arguments are the job's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retainlab.functions.columns import as_date
from retainlab.operators import cohort as cohort_ops
from retainlab.operators import events as event_ops
from retainlab.operators import features as feature_ops
from retainlab.schemas import LOG_NAMES
from retainlab.sources.tables import read_table, read_tables

DEFAULT_DATE = "2026-03-15"
DEFAULT_APP = "word_trek"
DEFAULT_LANGUAGE = "En"
WINDOW_DAYS = 7


def load_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, LOG_NAMES)


def load_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_install_date")


def cohort_events(
    logs: dict[str, DataFrame],
    *,
    install_date=None,
    app: str | None = None,
    language: str | None = None,
    days: int = WINDOW_DAYS,
    value_filters: bool = True,
    last_day: int | None = None,
    date_range: tuple | None = None,
) -> DataFrame:
    """Unified events narrowed to what the given cohort(s) can use.

    For install dates from ``S`` to ``E`` the scan is bounded to
    ``[S, E + last_day]`` (``last_day`` defaults to the end of week two).
    """
    kw: dict = {"app": app, "language": language}
    if install_date is not None:
        date_range = (install_date, install_date)
    if date_range is not None:
        span = (2 * days - 1) if last_day is None else last_day
        kw["start_date"] = as_date(date_range[0])
        kw["end_date"] = as_date(date_range[1]) + dt.timedelta(days=span)
    return event_ops.unified_events(logs, value_filters=value_filters, **kw)


def build_reports(
    installs: DataFrame,
    logs: dict[str, DataFrame],
    *,
    install_date=None,
    app: str | None = None,
    language: str | None = None,
    days: int = WINDOW_DAYS,
    date_range: tuple | None = None,
) -> DataFrame:
    """Report rows for the cohorts selected by the optional date (or inclusive
    date range), app and language."""
    members = cohort_ops.cohort_members(installs, install_date=install_date, app=app, language=language, date_range=date_range)
    events = cohort_events(logs, install_date=install_date, app=app, language=language, days=days, date_range=date_range)
    return feature_ops.member_reports(feature_ops.player_activity(events), members, days=days)


def _members(spark, data_dir, install_date, app, language):
    return cohort_ops.cohort_members(load_installs(spark, data_dir), install_date=install_date, app=app, language=language)


# ---------------------------------------------------------------- jobs


def cohort_select_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """New players of one app and language installed on one date."""
    return _members(spark, data_dir, install_date, app, language)


def install_validation_job(spark, data_dir):
    """Install groups (key and install date) with repeated rows: repeats and conflicts."""
    return cohort_ops.install_validation(load_installs(spark, data_dir))


def event_prefilter_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, log="play_levels"):
    """One raw log cut to the app, store platforms and days from the cohort date on."""
    return event_ops.event_prefilter(read_table(spark, data_dir, log), start_date=install_date, app=app)


def normalised_events_job(spark, data_dir, *, type_, source, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """Week-one events of one type, for every cohort of the app and language."""
    logs = {source: read_table(spark, data_dir, source)}
    events = event_ops.unified_events(logs, sources=[source], app=app, language=language)
    members = _members(spark, data_dir, None, app, language)
    return event_ops.normalised_events(events, members, days=days, type_=type_)


def events_play_level_job(spark, data_dir):
    """Week-one level plays in the common event shape."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_PLAY_LEVEL, source="play_levels")


def events_challenge_job(spark, data_dir):
    """Week-one daily-challenge plays in the common event shape."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_CHALLENGE, source="challenge_play_levels")


def events_coin_gain_job(spark, data_dir):
    """Week-one coin gains with the balance after the gain."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_COIN_GAIN, source="coin_gains")


def events_coin_cost_job(spark, data_dir):
    """Week-one coin spending with the balance after the cost."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_COIN_COST, source="coin_costs")


def events_hint_job(spark, data_dir):
    """Week-one hint uses."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_HINT, source="item_use")


def events_video_hint_job(spark, data_dir):
    """Week-one video-hint uses."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_VIDEO_HINT, source="item_use")


def events_reward_video_job(spark, data_dir):
    """Week-one rewarded videos for coins or hints."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_REWARD_VIDEO, source="reward_videos")


def events_enjoy_tap_job(spark, data_dir):
    """Week-one rating-prompt taps, keeping the tapped name."""
    return normalised_events_job(spark, data_dir, type_=event_ops.TYPE_ENJOY_TAP, source="sys_new_taps")


def union_events_job(spark, data_dir, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """All eight week-one event sets as one set of distinct events."""
    events = event_ops.unified_events(load_logs(spark, data_dir), app=app, language=language)
    return event_ops.union_events(events, _members(spark, data_dir, None, app, language), days=days)


def cohort_build_all_rows(spark, data_dir, *, days=WINDOW_DAYS):
    """Report rows for every install date, app and language in one pass over each log."""
    return build_reports(load_installs(spark, data_dir), load_logs(spark, data_dir), days=days)


def app_reports(spark, data_dir, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """Report rows of every install date of one app and language."""
    return build_reports(load_installs(spark, data_dir), load_logs(spark, data_dir), app=app, language=language, days=days)


def retention_table_rows(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """One cohort's report: week-one features and week-two return time per new player."""
    return build_reports(
        load_installs(spark, data_dir),
        load_logs(spark, data_dir),
        install_date=install_date,
        app=app,
        language=language,
        days=days,
    )


def feature_aggregates_job(spark, data_dir):
    """Highest level, active days and challenge counts per member (word_trek, En)."""
    return feature_ops.feature_aggregates(app_reports(spark, data_dir))


def last_state_job(spark, data_dir):
    """Last balance, last rating answer and first purchase date per member (word_trek, En)."""
    return feature_ops.last_state(app_reports(spark, data_dir))


def first_return_by_source_job(spark, data_dir, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """Earliest second-week activity per member and log."""
    events = event_ops.unified_events(load_logs(spark, data_dir), app=app, language=language)
    return feature_ops.first_return_by_source(events, _members(spark, data_dir, None, app, language), days=days)


def first_return_job(spark, data_dir, *, app=DEFAULT_APP, language=DEFAULT_LANGUAGE, days=WINDOW_DAYS):
    """Earliest second-week return per member across all logs."""
    events = event_ops.unified_events(load_logs(spark, data_dir), app=app, language=language)
    return feature_ops.first_return(events, _members(spark, data_dir, None, app, language), days=days)
