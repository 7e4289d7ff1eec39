"""A clean install table maintained from a stream of install rows.

Per batch, key and install date (NULLs grouped together) the state keeps the
smallest and largest value row. Readers merge them with ``min``/``max``: a
group is clean while both are equal, and once a differing row arrives, in any
later batch, the group moves from the clean table to the rejects. The state
only grows by appended rows, and a batch that is replayed after a stop changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.schemas import INSTALLS, MEMBER_KEY
from retainlab.sources.tables import read_stored

_VALUES = [c for c in INSTALLS.fieldNames() if c not in MEMBER_KEY]
_VALUE_TYPE = T.StructType([f for f in INSTALLS.fields if f.name in _VALUES])
GROUPS = T.StructType(
    [f for f in INSTALLS.fields if f.name in MEMBER_KEY]
    + [T.StructField("lo", _VALUE_TYPE), T.StructField("hi", _VALUE_TYPE)]
)
_SAME = "lo IS NOT DISTINCT FROM hi"


class InstallStreamState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.groups_path = self.root + "/groups"

    def groups(self) -> DataFrame:
        return read_stored(self.spark, self.groups_path, GROUPS).groupBy(*MEMBER_KEY).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def clean(self) -> DataFrame:
        return self.groups().where(_SAME).select(*MEMBER_KEY, "lo.*").select(*INSTALLS.fieldNames())

    def rejects(self) -> DataFrame:
        return self.groups().where(f"NOT ({_SAME})")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        values = F.struct(*[F.col(c) for c in _VALUES])
        new = batch.groupBy(*MEMBER_KEY).agg(F.min(values).alias("lo"), F.max(values).alias("hi"))
        new.hint("rebalance", "install_date").write.mode("append").partitionBy("install_date").parquet(self.groups_path)


def run_available(spark: SparkSession, folder: str, state: InstallStreamState, checkpoint: str) -> None:
    """Process every install file that has arrived, then stop (resumable)."""
    q = (
        spark.readStream.schema(INSTALLS).parquet(folder)
        .writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
