"""Landing the raw event logs.

Each log is read with its declared schema (a drifted file fails the job),
rows missing a key field or the event time are quarantined with the reason,
and identical rows are kept once. Kept rows are stored partitioned by app and
event date. A delivery only adds rows that are not stored yet: late rows join
those of their date, and rerunning the same input leaves the output as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.plans.pipeline import new_run_root
from retainlab.schemas import KEY, LOG_NAMES
from retainlab.sources.tables import read_stored, read_table

REQUIRED = KEY + ["ts"]


def _missing(cols=REQUIRED):
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return F.when(F.size(missing) > 0, F.concat(F.lit("missing "), F.array_join(missing, ", ")))


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of which ``stored`` holds no equal one (NULLs are equal)."""
    return rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in rows.columns], "left_anti")


def ingest_log(name: str, log: DataFrame, out_root: str) -> DataFrame:
    """Add one delivery's kept and quarantined rows to the stored ones; returns the delivery's one-row count report."""
    flagged = log.withColumn("reason", _missing())
    quarantined = flagged.where(F.col("reason").isNotNull())
    kept = flagged.where(F.col("reason").isNull()).drop("reason").distinct().withColumn("event_date", F.to_date("ts"))
    kept_path, quarantine_path = f"{out_root}/kept/{name}", f"{out_root}/quarantine/{name}"
    first, last = log.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
    # Only partitions of the delivery's own dates can hold one of its rows.
    stored = read_stored(log.sparkSession, kept_path, T.StructType([*log.schema.fields, T.StructField("event_date", T.DateType())]))
    fresh = _not_stored(kept, stored.where(F.col("event_date").between(F.lit(first), F.lit(last))))
    fresh.hint("rebalance", "app_name", "event_date").write.mode("append").partitionBy("app_name", "event_date").parquet(kept_path)
    _not_stored(quarantined, read_stored(log.sparkSession, quarantine_path, quarantined.schema)).write.mode("append").parquet(quarantine_path)
    return ingest_counts({name: log})


def ingest_event_logs(spark, data_dir, out_root: str) -> DataFrame:
    parts = [ingest_log(n, read_table(spark, data_dir, n, verify=True), out_root) for n in LOG_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """The same counts computed without writing, in one aggregation per log."""
    parts = []
    for name, log in logs.items():
        q = F.col("_q")
        g = log.withColumn("_q", _missing().isNotNull()).groupBy(*log.columns, "_q").agg(F.count(F.lit(1)).alias("c"))
        parts.append(
            g.agg(
                F.sum("c").alias("rows_read"),
                F.coalesce(F.sum(F.when(q, F.col("c"))), F.lit(0)).alias("rows_quarantined"),
                F.coalesce(F.sum(F.when(~q, F.col("c") - 1)), F.lit(0)).alias("duplicates_dropped"),
                F.count(F.when(~q, F.lit(1))).alias("rows_kept"),
            ).select(F.lit(name).alias("log"), *[F.col(c).cast("bigint") for c in ("rows_read", "rows_quarantined", "duplicates_dropped", "rows_kept")])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_event_logs_job(spark, data_dir, *, root: str | None = None):
    """Land the seven logs below a run folder and report counts per log."""
    return ingest_event_logs(spark, data_dir, (root or new_run_root(spark, "ingest")))
