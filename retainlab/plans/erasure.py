"""Stored tables from which players can be erased.

A table is stored in shards by a hash of the player id, so erasing some
players reads and rewrites only their shards. The new shards take the place of
the old ones, and no copy of an erased row is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.session import materialize

SHARDS = 64
SHARD = "user_shard"


def _shard(shards: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(shards)).cast("int")


def _write(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", SHARD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SHARD).parquet(path)


def store_table(rows: DataFrame, path: str, *, shards: int = SHARDS) -> None:
    """Store a table that has a ``user_id``, repeated rows included."""
    _write(rows.withColumn(SHARD, _shard(shards)), path)


def erase_players(spark: SparkSession, paths: Mapping[str, str], players: DataFrame, *, shards: int = SHARDS) -> DataFrame:
    """Delete every row of the given players from the tables stored at ``paths``.

    ``players`` has a ``user_id``; repeated ids count once, null ids match
    nothing. Returns table_name, rows_before, rows_removed and rows_after. A
    run that was stopped can be repeated, and a repeated run removes nothing.
    """
    players = materialize(players.select("user_id").where("user_id is not null").distinct())
    touched = [r[SHARD] for r in players.select(_shard(shards).alias(SHARD)).distinct().collect()]
    found = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        before, mine = stored.count(), stored.where(F.col(SHARD).isin(touched))
        kept = materialize(mine.join(players, "user_id", "left_anti").select(*stored.columns))
        removed = mine.join(players, "user_id", "left_semi").count()
        emptied = {r[SHARD] for r in mine.select(SHARD).distinct().collect()} - {r[SHARD] for r in kept.select(SHARD).distinct().collect()}
        if removed:
            _write(kept, path)
        # A shard without remaining rows is not part of that write.
        for shard in sorted(emptied):
            kept.limit(0).drop(SHARD).write.mode("overwrite").parquet(f"{path}/{SHARD}={shard}")
        found.append((name, before, removed, spark.read.schema(stored.schema).parquet(path).count()))
    return spark.createDataFrame(found, "table_name string, rows_before long, rows_removed long, rows_after long")
