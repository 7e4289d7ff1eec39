"""What players do over time: their play sessions, the level they stop at, and
the other apps they turn to.

A player's events are reduced to one row per half hour, day or level before
they are put in order, so a player with very many events never fills one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.functions.columns import count_if, day_offset, ratio
from retainlab.operators.events import TYPE_PLAY_LEVEL
from retainlab.operators.features import active_day_bits, window_activity
from retainlab.schemas import KEY, MEMBER_KEY
from retainlab.session import materialize

PLAYER = ["user_id", "app_name"]


def play_sessions(logs: dict[str, DataFrame], *, gap_minutes: int = 30) -> DataFrame:
    """Each player's sessions: runs of events at most ``gap_minutes`` apart.

    Rows of a log that differ only in their arrival are one event. Events in
    the same slot of ``gap_minutes`` always share a session, so each slot is
    reduced to its first and last event, and only slots are put in order.
    """
    slot = F.window("ts", f"{gap_minutes} minutes").start
    slots = [
        log.drop("recv_ts").distinct()
        .select(*PLAYER, "ts", slot.alias("slot"), F.lit(int(name == "play_levels")).alias("level_play"))
        for name, log in logs.items()
    ]
    busy = reduce(DataFrame.unionByName, slots).groupBy(*PLAYER, "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.sum("level_play").alias("level_plays"))
    in_order = Window.partitionBy(*PLAYER).orderBy("slot")
    opens = F.lag("last").over(in_order).isNull() | (F.col("first") - F.lag("last").over(in_order) > F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    numbered = busy.withColumn("opens", opens.cast("int")).withColumn("session_number", F.sum("opens").over(in_order).cast("int"))
    return numbered.groupBy(*PLAYER, "session_number").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.sum("level_plays").alias("level_plays"))


def level_dropoff(events: DataFrame, members: DataFrame, *, days: int = 7) -> DataFrame:
    """Per app, language and level: week-one plays and players, the players whose
    week ended at the level, and those of them who did not return in week two.

    One pass over the events: plays are told apart by time, level and balance,
    all other events of a player and day only carry the first return.
    """
    play = F.when(F.col("obs_ok") & (F.col("type") == TYPE_PLAY_LEVEL) & F.col("level").isNotNull(), F.struct("ts", "level", "coin_after"))
    once = events.groupBy(*KEY, F.to_date("ts").alias("event_date"), play.alias("play")).agg(F.max("ret_ok").alias("ret"))
    daily = once.groupBy(*KEY, "event_date", "play.level").agg(
        F.count("play").alias("plays"), F.max("play.ts").alias("last"), F.max("ret").alias("ret"))
    week_one = F.col("d") < days
    by_level = (
        daily.join(members.select(*MEMBER_KEY), KEY)
        .withColumn("d", day_offset("event_date", "install_date"))
        .where(F.col("d").between(0, 2 * days - 1))
        .groupBy(*MEMBER_KEY, "level")
        .agg(F.sum(F.when(week_one, F.col("plays"))).alias("plays"), F.max(F.when(week_one, F.col("last"))).alias("last"),
             F.max(F.when(~week_one, F.col("ret"))).alias("ret"))
    )
    member = Window.partitionBy(*MEMBER_KEY)
    end = F.max(F.when(F.col("last").isNotNull(), F.struct("last", "level"))).over(member)
    ended = by_level.withColumn("ended", end.getField("level") == F.col("level")).withColumn("returned", F.coalesce(F.max("ret").over(member), F.lit(False)))
    return ended.where("plays > 0").groupBy("app_name", "puzzle_language", "level").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("players"), count_if(F.col("ended")).alias("ended"),
        count_if(F.col("ended") & ~F.col("returned")).alias("lost"),
    ).withColumn("lost_share", ratio("lost", "players"))


def moves_between_apps(events: DataFrame, members: DataFrame, logs: dict[str, DataFrame], *, days: int = 7) -> DataFrame:
    """Players lost to an app, and how many of them used each other app in the
    week they were expected back.

    ``events`` decide who is lost; any row of ``logs`` counts as use of an app.
    """
    lost = materialize(window_activity(active_day_bits(events, members, last_day=2 * days - 1), [days]).where("retained = 0").select(*MEMBER_KEY))
    used = [log.select("user_id", F.col("app_name").alias("other_app"), F.to_date("ts").alias("event_date")) for log in logs.values()]
    used = materialize(reduce(DataFrame.unionByName, used).distinct())
    moved = (
        lost.join(used, "user_id")
        .where((F.col("other_app") != F.col("app_name")) & F.datediff("event_date", "install_date").between(days, 2 * days - 1))
        .select(*MEMBER_KEY, "other_app").distinct()
        .groupBy("app_name", "other_app").agg(F.count(F.lit(1)).alias("active"))
    )
    apps = used.agg(F.collect_set("other_app").alias("apps")).scalar()
    pairs = lost.groupBy("app_name").agg(F.count(F.lit(1)).alias("lost_players")).withColumn("apps", apps).withColumn("other_app", F.explode("apps"))
    return pairs.where("other_app <> app_name").join(moved, ["app_name", "other_app"], "left").select(
        "app_name", "other_app", "lost_players", F.coalesce("active", F.lit(0)).cast("long").alias("active_in_other"))
