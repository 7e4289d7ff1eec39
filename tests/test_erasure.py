"""Erasing players from stored tables of made-up rows."""

import glob

import pyarrow.parquet as pq

from retainlab.plans.erasure import SHARD, erase_players, store_table


def test_only_the_requested_players_go_and_no_copy_stays(spark, scratch_dir):
    rows = [(k % 40, f"app{k % 3}", None if k % 5 else k) for k in range(400)] + [(7, "app0", None)] * 3
    paths = {"events": scratch_dir + "/events", "single": scratch_dir + "/single", "other": scratch_dir + "/other"}
    tables = {"events": rows, "single": [(7, "x", 1)], "other": [(1, "x", 1), (1, "x", 1)]}
    for name, data in tables.items():
        store_table(spark.createDataFrame(data, "user_id long, app_name string, level int"), paths[name], shards=8)
    players = spark.createDataFrame([(7,), (7,), (12,), (None,), (999,)], "user_id long")
    gone = {name: sum(r[0] in (7, 12) for r in data) for name, data in tables.items()}
    found = {r["table_name"]: tuple(r)[1:] for r in erase_players(spark, paths, players, shards=8).collect()}
    assert found == {name: (len(data), gone[name], len(data) - gone[name]) for name, data in tables.items()}
    for name, data in tables.items():
        left = [tuple(r) for r in spark.read.schema("user_id long, app_name string, level int").parquet(paths[name]).select("user_id", "app_name", "level").collect()]
        assert sorted(left, key=str) == sorted((r for r in data if r[0] not in (7, 12)), key=str)
        files = glob.glob(f"{paths[name]}/{SHARD}=*/*.parquet")
        assert not {7, 12} & {v for f in files for v in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()}
    again = erase_players(spark, paths, players, shards=8).collect()
    assert all(r["rows_removed"] == 0 and r["rows_before"] == r["rows_after"] for r in again)
