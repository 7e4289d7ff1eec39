"""Event normalisation: seven raw logs into one tagged event shape.

Every log is scanned once. Each row gets two flags instead of being routed
into separate per-window extracts:

* ``obs_ok``: the row counts as week-one (observation) activity. Item use
  counts only for ``hint`` and ``video_hint``; rewarded videos only for the
  ``coin`` and ``hint`` slots; taps only when the name contains ``enjoy``.
* ``ret_ok``: the row counts as a week-two return. The video and tap filters
  apply here too, but any item use counts.

Rows that are neither are dropped at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date, day_offset
from retainlab.schemas import KEY, LOG_NAMES, NORMALISED_EVENT, STORE_PLATFORMS

# Event type tags of the normalised shape; the challenge tag keeps its
# historical spelling because stored rows and downstream reports use it.
TYPE_PLAY_LEVEL = "play_level"
TYPE_CHALLENGE = "challege_play_level"
TYPE_COIN_GAIN = "coin_gain"
TYPE_COIN_COST = "coin_cost"
TYPE_HINT = "item_use_hint"
TYPE_VIDEO_HINT = "item_use_videohint"
TYPE_REWARD_VIDEO = "reward_video"
TYPE_ENJOY_TAP = "sys_new_tap"

# Reward-video slots and tap-name fragment that count as activity.
REWARD_SLOTS = ["coin", "hint"]
ENJOY_FRAGMENT = "enjoy"

UNIFIED_COLUMNS = KEY + [
    "ts",
    "level",
    "challenge_date",
    "coin_after",
    "name",
    "type",
    "obs_ok",
    "ret_ok",
    "recv_ts",
    "source",
]


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def _shape(
    df: DataFrame,
    source: str,
    *,
    type_: Column,
    obs_ok: Column,
    ret_ok: Column,
    level: Column | None = None,
    challenge_date: Column | None = None,
    coin_after: Column | None = None,
    name: Column | None = None,
) -> DataFrame:
    return df.select(
        *KEY,
        "ts",
        (level if level is not None else F.col("level")).alias("level"),
        (challenge_date if challenge_date is not None else _null("string")).alias("challenge_date"),
        (coin_after if coin_after is not None else _null("int")).alias("coin_after"),
        (name if name is not None else _null("string")).alias("name"),
        type_.alias("type"),
        obs_ok.alias("obs_ok"),
        ret_ok.alias("ret_ok"),
        "recv_ts",
        F.lit(source).alias("source"),
    )


def unify_log(source: str, df: DataFrame, *, value_filters: bool = True) -> DataFrame:
    """Project one raw log into the unified shape with its activity flags.

    With ``value_filters`` false, every row is kept and flagged as activity in
    both windows (for reports that count any logged activity).
    """
    yes = F.lit(True)
    if source == "play_levels":
        out = _shape(df, source, type_=F.lit(TYPE_PLAY_LEVEL), obs_ok=yes, ret_ok=yes, coin_after=F.col("coin_after"))
    elif source == "challenge_play_levels":
        out = _shape(
            df,
            source,
            type_=F.lit(TYPE_CHALLENGE),
            obs_ok=yes,
            ret_ok=yes,
            level=F.coalesce(F.col("level"), F.col("challenge_level")),
            challenge_date=F.col("challenge_date"),
        )
    elif source == "coin_gains":
        out = _shape(
            df,
            source,
            type_=F.lit(TYPE_COIN_GAIN),
            obs_ok=yes,
            ret_ok=yes,
            coin_after=F.try_add(F.col("coin_before"), F.col("coin_award")),
        )
    elif source == "coin_costs":
        out = _shape(
            df,
            source,
            type_=F.lit(TYPE_COIN_COST),
            obs_ok=yes,
            ret_ok=yes,
            coin_after=F.try_subtract(F.col("coin_before"), F.col("cost")),
        )
    elif source == "item_use":
        item = F.col("item_type")
        type_ = F.when(item == "hint", F.lit(TYPE_HINT)).when(item == "video_hint", F.lit(TYPE_VIDEO_HINT))
        obs = F.coalesce(item.isin("hint", "video_hint"), F.lit(False))
        out = _shape(df, source, type_=type_, obs_ok=obs, ret_ok=yes)
    elif source == "reward_videos":
        ok = F.coalesce(F.col("slot").isin(REWARD_SLOTS), F.lit(False))
        out = _shape(df, source, type_=F.lit(TYPE_REWARD_VIDEO), obs_ok=ok, ret_ok=ok)
    elif source == "sys_new_taps":
        ok = F.coalesce(F.col("name").contains(ENJOY_FRAGMENT), F.lit(False))
        out = _shape(df, source, type_=F.lit(TYPE_ENJOY_TAP), obs_ok=ok, ret_ok=ok, name=F.col("name"))
    else:
        raise ValueError(f"unknown event log {source!r}")
    if not value_filters:
        return out.withColumn("obs_ok", yes).withColumn("ret_ok", yes)
    return out.where(F.col("obs_ok") | F.col("ret_ok"))


def event_prefilter(
    log: DataFrame,
    *,
    start_date=None,
    end_date=None,
    app: str | None = None,
    language: str | None = None,
) -> DataFrame:
    """Cut a raw log to one app, the store platforms and a day range, unchanged otherwise.

    The bounds are literals on ``ts`` so Parquet row groups (and date
    partitions of a partitioned log) outside the range are skipped.
    """
    cond = F.col("platform").isin(STORE_PLATFORMS) & F.col("ts").isNotNull()
    if app is not None:
        cond &= F.col("app_name") == F.lit(app)
    if language is not None:
        cond &= F.col("puzzle_language") == F.lit(language)
    if start_date is not None:
        cond &= F.col("ts") >= F.lit(as_date(start_date)).cast("timestamp_ntz")
    if end_date is not None:
        cond &= F.col("ts") < F.date_add(F.lit(as_date(end_date)), 1).cast("timestamp_ntz")
    return log.where(cond)


def unified_events(
    logs: dict[str, DataFrame],
    *,
    value_filters: bool = True,
    sources=None,
    **prefilter,
) -> DataFrame:
    """All logs, pre-filtered and unified, as one lazy ``unionByName``."""
    parts = [
        unify_log(name, event_prefilter(logs[name], **prefilter), value_filters=value_filters)
        for name in (sources or LOG_NAMES)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def member_events(events: DataFrame, members: DataFrame, *, first_day: int, last_day: int) -> DataFrame:
    """Event rows joined to the members they belong to, within a day-offset band.

    An event matches when user, app and platform are equal and its language
    text equals the member's exactly. ``d`` is the calendar-day offset.
    """
    return (
        events.join(members, KEY, "inner")
        .withColumn("d", day_offset("ts", "install_date"))
        .where(F.col("d").between(first_day, last_day))
    )


def normalised_events(events: DataFrame, members: DataFrame, *, days: int = 7, type_: str | None = None) -> DataFrame:
    """Week-one observation events of every member in the 13-column shape.

    Repeats are kept; ``type_`` restricts to one event type.
    """
    ev = events.where(F.col("obs_ok"))
    if type_ is not None:
        ev = ev.where(F.col("type") == type_)
    return member_events(ev, members, first_day=0, last_day=days - 1).select(*NORMALISED_EVENT.fieldNames())


def union_events(events: DataFrame, members: DataFrame, *, days: int = 7) -> DataFrame:
    """The distinct week-one observation events (equal in all 13 columns kept once).

    Repeats are removed before the join, on a key that holds the event time, so
    a very active player's events spread over many tasks. A member has one row
    per install date, so the join brings no repeats back.
    """
    distinct = events.where(F.col("obs_ok")).select(*KEY, "ts", "level", "challenge_date", "coin_after", "name", "type").distinct()
    return member_events(distinct, members, first_day=0, last_day=days - 1).select(*NORMALISED_EVENT.fieldNames())
