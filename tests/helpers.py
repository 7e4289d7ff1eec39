"""Comparison helpers: run a statement in DuckDB over the same Parquet tables
and compare its rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = [
    "player_install_date",
    "play_levels",
    "challenge_play_levels",
    "coin_gains",
    "coin_costs",
    "item_use",
    "reward_videos",
    "sys_new_taps",
]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str):
    cols, expected = duck_rows(sql, data_dir)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    g, e = canon(got), canon(expected)
    assert len(g) == len(e), (len(g), len(e))
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"rows differ; expected-not-got {missing}; got-not-expected {extra}")
