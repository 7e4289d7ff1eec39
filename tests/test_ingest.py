import os

from cases import ev, tables, ts
from retainlab.plans.ingest import ingest_log


def test_second_delivery_adds_to_a_date_and_a_rerun_adds_nothing(spark, scratch_dir):
    rows = [ev(ts(0), 1, 5), ev(ts(0), 1, 5), ev(ts(1), 2, None), (None, *ev(ts(0), 9, 9)[1:])]
    late = [ev(ts(0, 13), 3, 7)]
    first, second = (tables(spark, [], play_levels=x)[1]["play_levels"] for x in (rows, late))
    root = os.path.join(scratch_dir, "landed")
    stored = lambda kind: spark.read.parquet(f"{root}/{kind}/play_levels").count()
    assert tuple(ingest_log("play_levels", first, root).first()) == ("play_levels", 4, 1, 1, 2)
    assert tuple(ingest_log("play_levels", second, root).first()) == ("play_levels", 1, 0, 0, 1)
    assert (stored("kept"), stored("quarantine")) == (3, 1)
    ingest_log("play_levels", first, root)
    assert (stored("kept"), stored("quarantine")) == (3, 1)
