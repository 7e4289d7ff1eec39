"""Week-one features and week-two return label of every cohort member.

The plan is built for skewed keys (one test account can own a large share of
all events) and for many cohorts at once:

1. All unified events are aggregated per player and calendar day, challenge
   rows also by (ts, level, challenge date), the columns that make two union
   rows equal. So repeats collapse without a second scan, and as the key
   includes ``ts``, even a very hot player spreads over many tasks. Map-side,
   all other events of a player and day become one row.
2. The challenge rows of a player and day are counted and joined to the rest.
3. The player-day rows, far fewer than events, are joined to the members on
   the player key; the day offset then decides the window, so each member is
   matched with its own install date.
4. A second aggregation per member and install date reuses the join's hash
   partitioning on the player key: no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import day_offset, latest
from retainlab.operators.events import TYPE_PLAY_LEVEL
from retainlab.schemas import KEY, MEMBER_KEY, REPORT_COLUMNS

def player_activity(events: DataFrame, *, arrival_day: Column | None = None) -> DataFrame:
    """Per player and event day (and arrival day, when given) partial aggregates.

    ``arrival_day`` is a date expression over ``recv_ts``; keeping it in the
    grain lets a later step rebuild reports from the rows that had arrived by
    a cut-off, without re-reading the logs.
    """
    is_challenge = F.col("challenge_date").isNotNull()
    ev = events.withColumn("event_date", F.to_date("ts")).withColumn("challenge", F.when(is_challenge, F.struct("ts", "level", "challenge_date")))
    grain, arrived = KEY + ["event_date"], []
    once = grain + ["challenge"]
    if arrival_day is not None:
        # Of a repeated challenge row the earliest arrival counts.
        ev = ev.withColumn("arrival", arrival_day).withColumn("own_arrival", F.when(~is_challenge, F.col("arrival")))
        once, arrived = once + ["own_arrival"], [F.min("arrival").alias("arrival_day")]
        grain = grain + ["arrival_day"]
    obs = F.col("obs_ok")
    distinct = ev.groupBy(*once).agg(
        F.max(obs).alias("obs_any"),
        F.max(F.when(obs & (F.col("type") == TYPE_PLAY_LEVEL), F.col("level"))).alias("level_max"),
        F.max(F.when(obs, latest("ts", "coin_after"))).alias("coin_last"),
        F.max(F.when(obs, latest("ts", "name"))).alias("enjoy_last"),
        F.min(F.when(F.col("ret_ok"), F.col("ts"))).alias("first_ret_ts"),
        *arrived,
    )
    counted = F.col("obs_any") & F.col("challenge").isNotNull()
    return distinct.groupBy(*grain).agg(
        *[F.max(c).alias(c) for c in ("obs_any", "level_max", "coin_last", "enjoy_last")],
        F.collect_set(F.when(counted, F.col("challenge.challenge_date"))).alias("challenge_dates"),
        F.count(F.when(counted, F.lit(1))).alias("challenge_rows"),
        F.min("first_ret_ts").alias("first_ret_ts"),
    )


# The report columns computed from a member's activity.
COMPUTED_COLUMNS = ["level_max", "load_days", "challenge_gids", "challenge_games", "coin_after", "enjoy_status", "retention_ts"]


def _windows(days: int) -> tuple[Column, Column]:
    """Conditions on a joined activity row: counts for week one; is a week-two return."""
    return F.col("obs_any") & (F.col("d") <= days - 1), F.col("d") >= days


def _report_aggs(win: Column, back: Column, prefix: str = "") -> list[Column]:
    """The computed report columns as aggregates over a member's activity rows."""
    return [
        F.max(F.when(win, F.col("level_max"))).alias(prefix + "level_max"),
        F.size(F.collect_set(F.when(win, F.col("event_date")))).cast("bigint").alias(prefix + "load_days"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(win, F.col("challenge_dates")))))).cast("bigint").alias(prefix + "challenge_gids"),
        F.coalesce(F.sum(F.when(win, F.col("challenge_rows"))), F.lit(0)).cast("bigint").alias(prefix + "challenge_games"),
        F.max(F.when(win, F.col("coin_last"))).getField("coin_after").alias(prefix + "coin_after"),
        F.max(F.when(win, F.col("enjoy_last"))).getField("name").alias(prefix + "enjoy_status"),
        F.min(F.when(back, F.col("first_ret_ts"))).alias(prefix + "retention_ts"),
    ]


def _member_activity(activity: DataFrame, members: DataFrame, days: int) -> DataFrame:
    j = activity.join(members, KEY, "inner").withColumn("d", F.datediff("event_date", "install_date"))
    return j.where(F.col("d").between(0, 2 * days - 1))


def member_report_versions(activity: DataFrame, members: DataFrame, *, days: int = 7, arrival_before: Column) -> DataFrame:
    """Two builds of every member's report in one join and one aggregation.

    The computed columns of a build over all activity, and (prefixed
    ``early_``) of a build over the activity whose ``arrival_day`` is earlier
    than ``arrival_before``. A build has a row for the member when its
    ``load_days`` is above 0; members with no row in either are left out.
    """
    win, back = _windows(days)
    ok = F.col("arrival_day") < arrival_before
    out = _member_activity(activity, members, days).groupBy(*MEMBER_KEY, "first_nation", "first_iap_date").agg(
        *_report_aggs(win, back), *_report_aggs(win & ok, back & ok, "early_")
    )
    return out.where((F.col("load_days") > 0) | (F.col("early_load_days") > 0))


def report_version(versions: DataFrame, *, early: bool) -> DataFrame:
    """The report rows (15 columns) of one of the two builds of
    :func:`member_report_versions`."""
    prefix = "early_" if early else ""
    picked = versions.select(
        *MEMBER_KEY, "first_nation", "first_iap_date", *[F.col(prefix + c).alias(c) for c in COMPUTED_COLUMNS]
    )
    return (
        picked.where(F.col("load_days") > 0)
        .withColumn("retention_predict", F.lit(None).cast("int"))
        .select(*REPORT_COLUMNS)
    )


def member_reports(
    activity: DataFrame,
    members: DataFrame,
    *,
    days: int = 7,
    arrival_before: Column | None = None,
    keep_inactive: bool = False,
) -> DataFrame:
    """Report rows (15 columns) of members with week-one activity.

    ``arrival_before`` is a date expression over the member's columns; only
    activity whose ``arrival_day`` is earlier counts. ``keep_inactive`` also
    returns members without week-one activity (``load_days`` 0), which
    comparisons between two builds need.
    """
    j = _member_activity(activity, members, days)
    if arrival_before is not None:
        j = j.where(F.col("arrival_day") < arrival_before)
    out = j.groupBy(*MEMBER_KEY, "first_nation", "first_iap_date").agg(*_report_aggs(*_windows(days)))
    if not keep_inactive:
        out = out.where(F.col("load_days") > 0)
    return out.withColumn("retention_predict", F.lit(None).cast("int")).select(*REPORT_COLUMNS)


def feature_aggregates(reports: DataFrame) -> DataFrame:
    """The count and level features of the report rows."""
    return reports.select(*MEMBER_KEY, "first_nation", "level_max", "load_days", "challenge_gids", "challenge_games")


def last_state(reports: DataFrame) -> DataFrame:
    """The last-known balance, rating answer and first purchase date of the report rows."""
    return reports.select(*MEMBER_KEY, "coin_after", "enjoy_status", "first_iap_date")


def first_return_by_source(events: DataFrame, members: DataFrame, *, days: int = 7) -> DataFrame:
    """Earliest second-week activity per member and log (pre-aggregated per player-day)."""
    daily = (
        events.where(F.col("ret_ok"))
        .withColumn("event_date", F.to_date("ts"))
        .groupBy(*KEY, "event_date", "source")
        .agg(F.min("ts").alias("first_ts"))
    )
    return (
        daily.join(members.select(*MEMBER_KEY), KEY, "inner")
        .where(F.datediff("event_date", "install_date").between(days, 2 * days - 1))
        .groupBy(*MEMBER_KEY, "source")
        .agg(F.min("first_ts").alias("retention_ts"))
        .select(*MEMBER_KEY, "source", F.lit("true").alias("retention_status"), "retention_ts")
    )


def first_return(events: DataFrame, members: DataFrame, *, days: int = 7) -> DataFrame:
    """Earliest second-week return per member, across all logs."""
    return (
        first_return_by_source(events, members, days=days)
        .groupBy(*MEMBER_KEY)
        .agg(F.min("retention_ts").alias("retention_ts"))
    )


def day_offsets(events: DataFrame, members: DataFrame, *, last_day: int) -> DataFrame:
    """Distinct (member, day offset) pairs with any matching activity, from player-day rows."""
    daily = events.select(*KEY, F.to_date("ts").alias("event_date")).distinct()
    return (
        daily.join(members.select(*MEMBER_KEY), KEY, "inner")
        .withColumn("day_offset", day_offset("event_date", "install_date"))
        .where(F.col("day_offset").between(0, last_day))
        .select(*MEMBER_KEY, "day_offset")
    )


def active_day_bits(events: DataFrame, members: DataFrame, *, last_day: int) -> DataFrame:
    """Each member's active days as two bit sets: ``observed`` for days with
    activity that counts as observation, ``returned`` for days with activity
    that counts as a return. Bit ``d`` stands for ``d`` days after the install.

    Any window's active days and returns can be read from them, so comparing
    windows takes one pass over the logs. Holds up to 63 days.
    """
    daily = events.groupBy(*KEY, F.to_date("ts").alias("event_date")).agg(F.max("obs_ok").alias("obs"), F.max("ret_ok").alias("ret"))
    rows = (
        daily.join(members.select(*MEMBER_KEY), KEY, "inner")
        .withColumn("d", day_offset("event_date", "install_date"))
        .where(F.col("d").between(0, last_day))
    )
    bits = lambda flag: F.bit_or(F.when(F.col(flag), F.expr("shiftleft(1L, d)")).otherwise(F.lit(0).cast("long")))
    return rows.groupBy(*MEMBER_KEY).agg(bits("obs").alias("observed"), bits("ret").alias("returned"))


def window_activity(bits: DataFrame, windows: list[int]) -> DataFrame:
    """One row per member and window length with at least one active day in it:
    ``window_days``, ``load_days`` and ``retained`` (active in the equally long
    window that follows), from :func:`active_day_bits`."""
    n = bits.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    mask = F.expr("shiftleft(1L, window_days) - 1")
    return n.select(
        *MEMBER_KEY,
        "window_days",
        F.bit_count(F.col("observed").bitwiseAND(mask)).cast("bigint").alias("load_days"),
        (F.expr("shiftright(returned, window_days)").bitwiseAND(mask) != 0).cast("int").alias("retained"),
    ).where(F.col("load_days") > 0)


def early_reports(activity: DataFrame, members: DataFrame, *, days: int = 7) -> DataFrame:
    """Report rows as they stand after each of the first ``days`` days, with ``days_seen``.

    Features come from the activity of the days seen, a later purchase is not
    known yet, and the return time is that of week two. A member without
    activity in the days seen has no row for them.
    """
    seen = F.col("days_seen")
    rows = (
        _member_activity(activity, members, days)
        .withColumn("days_seen", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .where((F.col("d") < seen) | (F.col("d") >= days))
        .groupBy(*MEMBER_KEY, "first_nation", "first_iap_date", "days_seen")
        .agg(*_report_aggs(F.col("obs_any") & (F.col("d") < seen), F.col("d") >= days))
        .where(F.col("load_days") > 0)
    )
    known = F.when(F.col("first_iap_date") < F.date_add("install_date", seen), F.col("first_iap_date"))
    return rows.withColumn("first_iap_date", known).withColumn("retention_predict", F.lit(None).cast("int")).select(*REPORT_COLUMNS, "days_seen")
