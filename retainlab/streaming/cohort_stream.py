"""Incremental cohort state from streaming event logs.

The seven logs are file streams (rows land as files in arrival order); the
install table is read whole. One streaming query unions the unified logs and
hands each micro-batch to :func:`process_batch`, which updates tables kept
below a state folder:

* ``events``: distinct week-one observation events (the 13-column shape),
  partitioned by install date. New rows are appended after a null-safe
  anti-join against the partitions the batch touches, so a replayed batch or
  a resent row adds nothing.
* ``returns``: earliest second-week activity per member and batch; readers take
  the minimum.
* ``report``: one row per member, recomputed for the members a batch touches
  from ``events`` and ``returns``; a member's row of the latest batch counts.
* ``predictions``: the stand-in tree's class for every member whose week one
  has closed by the latest event time seen, revised when late rows change it.
* ``clock``: the latest event time seen in each batch, saved when all else is.

State tables only ever grow by appended rows, and every append may be repeated
without effect. A batch that stops halfway is replayed by Spark and completes
what is missing; no stored row is ever taken away.

No watermark is used: rows may arrive any number of days late and must still
count, so the state lives in partitioned tables (only touched partitions are
read) instead of in the streaming state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.functions.columns import latest
from retainlab.operators import events as event_ops
from retainlab.operators import tree as tree_ops
from retainlab.operators.events import TYPE_PLAY_LEVEL
from retainlab.operators.prepare import prepare_features
from retainlab.plans.modeling import predict_with
from retainlab.schemas import LOGS, MEMBER_KEY, NORMALISED_EVENT, REPORT, REPORT_COLUMNS
from retainlab.sources.tables import read_stored

EVENT_COLUMNS = NORMALISED_EVENT.fieldNames()
RETURNS = T.StructType([f for f in REPORT.fields if f.name in MEMBER_KEY] + [T.StructField("retention_ts", T.TimestampNTZType())])
PREDICTIONS = T.StructType(
    [f for f in REPORT.fields if f.name in MEMBER_KEY]
    + [T.StructField("load_days", T.LongType()), T.StructField("retention_predict", T.IntegerType())]
)
CLOCK = T.StructType([T.StructField("max_ts", T.TimestampNTZType())])


def _append(df: DataFrame, path: str) -> None:
    """Add rows to a state table, partitioned by install date."""
    df.hint("rebalance", "install_date").write.mode("append").partitionBy("install_date").parquet(path)


def _latest_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Each member's row of the latest batch that wrote one."""
    rows = read_stored(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    values = F.struct(*[c for c in schema.fieldNames() if c not in MEMBER_KEY])
    return rows.groupBy(*MEMBER_KEY).agg(F.max_by(values, "batch").alias("_row")).select(*MEMBER_KEY, "_row.*").select(*schema.fieldNames())


def reports_from_events(events: DataFrame, returns: DataFrame) -> DataFrame:
    """Report rows from distinct observation events and first returns.

    The distinct counts are over one member's week-one events, so the sets
    collected per member are bounded by one week of play.
    """
    obs = F.col("type") == TYPE_PLAY_LEVEL
    agg = events.groupBy(*MEMBER_KEY, "first_nation", "first_iap_date").agg(
        F.max(F.when(obs, F.col("level"))).alias("level_max"),
        F.size(F.collect_set(F.to_date("ts"))).cast("bigint").alias("load_days"),
        F.size(F.collect_set("challenge_date")).cast("bigint").alias("challenge_gids"),
        F.count("challenge_date").cast("bigint").alias("challenge_games"),
        F.max(latest("ts", "coin_after")).getField("coin_after").alias("coin_after"),
        F.max(latest("ts", "name")).getField("name").alias("enjoy_status"),
    )
    return (
        agg.join(returns, MEMBER_KEY, "left")
        .withColumn("retention_predict", F.lit(None).cast("int"))
        .select(*REPORT_COLUMNS)
    )


class CohortStreamState:
    """Paths of the state tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, members: DataFrame, *, days: int = 7,
                 tree: tree_ops.Tree = tree_ops.BOOTSTRAP_TREE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.members = members
        self.days = days
        self.tree = tree
        self.events_path = self.root + "/events"
        self.returns_path = self.root + "/returns"
        self.report_path = self.root + "/report"
        self.predictions_path = self.root + "/predictions"
        self.clock_path = self.root + "/clock"

    def events(self):
        return read_stored(self.spark, self.events_path, NORMALISED_EVENT).select(*EVENT_COLUMNS)

    def returns(self):
        return read_stored(self.spark, self.returns_path, RETURNS).groupBy(*MEMBER_KEY).agg(F.min("retention_ts").alias("retention_ts"))

    def report(self):
        return _latest_rows(self.spark, self.report_path, REPORT).select(*REPORT_COLUMNS)

    def predictions(self):
        return _latest_rows(self.spark, self.predictions_path, PREDICTIONS)

    def clock(self):
        r = read_stored(self.spark, self.clock_path, CLOCK).agg(F.max("max_ts")).first()
        return r[0] if r else None

    # -------------------------------------------------------------- batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        self._held = [batch]
        try:
            self._process(spark, batch, batch_id)
        finally:
            for df in self._held:
                df.unpersist()
            self._held = []

    def _hold(self, df: DataFrame) -> DataFrame:
        """Cache a frame for the rest of this batch; released when the batch ends."""
        df = df.persist()
        self._held.append(df)
        return df

    def _process(self, spark, batch, batch_id):
        days = self.days
        # 1. New distinct observation events.
        obs = event_ops.normalised_events(batch, self.members, days=days).distinct()
        obs = self._hold(obs)
        dates = [r[0] for r in obs.select("install_date").distinct().collect()]
        if dates:
            old = self.events().where(F.col("install_date").isin(dates))
            cond = [obs[c].eqNullSafe(old[c]) for c in EVENT_COLUMNS]
            fresh = obs.join(old, cond, "left_anti")
            _append(fresh, self.events_path)
        touched = obs.select(*MEMBER_KEY).distinct()

        # 2. First returns of this batch.
        back = event_ops.member_events(batch.where(F.col("ret_ok")), self.members.select(*MEMBER_KEY), first_day=days, last_day=2 * days - 1)
        new_ret = self._hold(back.groupBy(*MEMBER_KEY).agg(F.min("ts").alias("retention_ts")))
        rdates = [r[0] for r in new_ret.select("install_date").distinct().collect()]
        if rdates:
            _append(new_ret, self.returns_path)
        touched = self._hold(touched.unionByName(new_ret.select(*MEMBER_KEY)).distinct())
        all_dates = sorted(set(dates) | set(rdates))

        # 3. Report rows of the touched members, recomputed from the state.
        if all_dates:
            ev = self.events().where(F.col("install_date").isin(all_dates)).join(touched, MEMBER_KEY, "left_semi")
            rt = self.returns().where(F.col("install_date").isin(all_dates)).join(touched, MEMBER_KEY, "left_semi")
            rows = reports_from_events(ev, rt)
            _append(rows.withColumn("batch", F.lit(batch_id).cast("long")), self.report_path)

        # 4. Event-time clock and predictions for closed observation weeks.
        prev = self.clock()
        mx = batch.agg(F.max("ts")).first()[0]
        now = max([t for t in (prev, mx) if t is not None], default=None)
        if now is None:
            return
        # Week one of install date D has closed once event time reaches D + days.
        last_closed = (now - dt.timedelta(days=days)).date()
        closed = F.col("install_date") <= F.lit(last_closed)
        newly = closed
        if prev is not None:
            newly = closed & (F.col("install_date") > F.lit((prev - dt.timedelta(days=days)).date()))
        report = self.report()
        revise = report.join(touched, MEMBER_KEY, "left_semi").where(closed)
        emit = report.where(newly).unionByName(revise).dropDuplicates(MEMBER_KEY)
        preds = predict_with(self.tree, prepare_features(emit), out="retention_predict").select(*PREDICTIONS.fieldNames())
        _append(preds.withColumn("batch", F.lit(batch_id).cast("long")), self.predictions_path)
        # Saved last: a replay after a stop before this line sees the same weeks close again.
        if now != prev:
            spark.createDataFrame([(now,)], CLOCK).write.mode("append").parquet(self.clock_path)


def log_streams(spark: SparkSession, folders: dict[str, str], *, app: str | None = None, language: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The unified union of the seven logs read as file streams."""
    parts = []
    for name, folder in folders.items():
        r = spark.readStream.schema(LOGS[name])
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(event_ops.unify_log(name, event_ops.event_prefilter(r.parquet(folder), app=app, language=language)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_available(spark: SparkSession, folders: dict[str, str], state: CohortStreamState, checkpoint: str, *,
                  app: str | None = None, language: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived, then stop; progress is checkpointed,
    so the next call resumes where this one ended."""
    stream = log_streams(spark, folders, app=app, language=language, max_files_per_trigger=max_files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
