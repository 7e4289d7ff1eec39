"""The stored report table and its write paths.

A cohort slice is the rows of one install date, app and language. Every write
puts its slices into a folder of its own, a new version, and then appends them
to the slice log. The log decides which version of a slice is read, so its
append is the moment at which a write takes effect: a write that stops earlier
leaves every slice as it was, and readers never see half of one.

Nothing is overwritten, so a frame that was read before a write still finds its
files. :meth:`ReportStore.superseded_versions` names the folders that no slice
needs any more. The store assumes one writer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.functions.columns import as_date
from retainlab.schemas import MEMBER_KEY, REPORT, REPORT_COLUMNS, REPORT_PARTITIONS

# Rows of a stored slice lie in this order.
SLICE_ORDER = ["platform", "user_id"]
VERSION = T.StructField("version", T.StringType())

SLICE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("install_date", T.DateType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("puzzle_language", T.StringType()),
        T.StructField("built_on", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("job", T.StringType()),
        VERSION,
        # Writes are numbered; one that replaces hides all earlier versions of its slices.
        T.StructField("write", T.LongType()),
        T.StructField("replaces", T.BooleanType()),
    ]
)


def _slice_name(*before: str) -> Column:
    """A row's slice (after other columns) as one text. Empty and null names are the same folder."""
    return F.concat_ws("\n", *before, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in REPORT_PARTITIONS])


class ReportStore:
    """A report table at ``path`` (any Hadoop-compatible folder), plus its slice log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = self.path + "_slices"

    # ------------------------------------------------------------ reads

    def read(self) -> DataFrame:
        """All stored rows as of now, in report column order.

        The versions in force are a filter on folders, so replaced slices are
        never opened; filters on install date, app and language prune further.
        The driver holds one short text for each slice.
        """
        live = self.live_slices().where("rows > 0").select("version", _slice_name("version").alias("slice")).collect()
        if not live:
            return self.spark.createDataFrame([], REPORT)
        stored = self._files(*sorted({r["version"] for r in live}))
        return stored.where(_slice_name("version").isin([r["slice"] for r in live])).select(*REPORT_COLUMNS)

    def _folder(self, version: str) -> str:
        return f"{self.path}/version={version}"

    def _files(self, *versions: str) -> DataFrame:
        schema = T.StructType([*REPORT.fields, VERSION])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*map(self._folder, versions))

    def slice_log(self) -> DataFrame:
        """One row for each slice of each write, in all versions."""
        try:
            return self.spark.read.schema(SLICE_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # no slice stored yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], SLICE_LOG_SCHEMA)
            raise

    def live_slices(self) -> DataFrame:
        """The log's rows that are in force: each slice's last replacement and what was appended since."""
        replaced = F.max(F.when(F.col("replaces"), F.col("write"))).over(Window.partitionBy(*REPORT_PARTITIONS))
        return self.slice_log().withColumn("_first", F.coalesce(replaced, F.lit(0))).where("write >= _first").drop("_first")

    def superseded_versions(self) -> list[str]:
        """Folders of which every slice was replaced since, for the storage's own clean-up rule."""
        live = self.live_slices().select("version").distinct()
        return sorted(self._folder(r["version"]) for r in self.slice_log().select("version").distinct().join(live, "version", "left_anti").collect())

    def training_window(self, app: str, language: str, start: dt.date, end: dt.date) -> DataFrame:
        """Stored rows of one app and language with install dates in ``[start, end]``."""
        return self.read().where(
            (F.col("app_name") == app)
            & (F.col("puzzle_language") == language)
            & F.col("install_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
        )

    # ----------------------------------------------------------- writes

    def _write(self, rows: DataFrame) -> tuple[str, list[Row]]:
        """Write a new version; returns its name and the row count of each slice, counted on the stored files."""
        version = uuid.uuid4().hex
        (
            # Clustered by slice; adaptive execution splits an oversized slice
            # over several writers and merges small ones.
            rows.select(*REPORT_COLUMNS)
            .hint("rebalance", *REPORT_PARTITIONS)
            .sortWithinPartitions(*REPORT_PARTITIONS, *SLICE_ORDER)
            .write.partitionBy(*REPORT_PARTITIONS)
            .parquet(self._folder(version))
        )
        return version, self._files(version).groupBy(*REPORT_PARTITIONS).agg(F.count(F.lit(1)).alias("rows")).collect()

    def _commit(self, version: str, slices: dict[tuple, int], built_on: Callable[[tuple], dt.date | None], job: str, *, replaces: bool = True) -> None:
        """Put a version in force for the given slices (with their row counts), all at once."""
        if not slices:
            return
        write = (self.slice_log().agg(F.max("write")).first()[0] or 0) + 1
        rows = [(*key, built_on(key), n, job, version, write, replaces) for key, n in slices.items()]
        self.spark.createDataFrame(rows, SLICE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def replace_slice(self, rows: DataFrame, install_date, app: str, language: str, *, built_on=None, job: str = "build") -> int:
        """Replace the stored slice (date, app, language) with ``rows``; returns the row count.

        Rows outside the slice are rejected, so a build can never spill into
        a neighbouring one.
        """
        d = as_date(install_date)
        in_slice = (F.col("install_date") == F.lit(d)) & (F.col("app_name") == app) & (F.col("puzzle_language") == language)
        # Checked while writing: a row of another slice fails the job.
        refused = F.raise_error(F.lit(f"row outside the slice {d}, {app!r}, {language!r}"))
        checked = rows.where(F.when(~F.coalesce(in_slice, F.lit(False)), refused).isNull())
        return sum(self.replace_slices(checked, [(d, app, language)], built_on=built_on, job=job).values())

    def replace_slices(self, rows: DataFrame, slices: list[tuple], *, built_on=None, job: str = "build") -> dict[tuple, int]:
        """Replace every slice that ``rows`` hold, and empty the listed ones that
        they don't; returns the row count of each.

        ``built_on`` is one date for all slices or a map from install date to date.
        """
        def day(key):
            b = built_on.get(key[0]) if isinstance(built_on, dict) else built_on
            return as_date(b) if b else None

        version, counted = self._write(rows)
        found = {(as_date(d), app, language): 0 for d, app, language in slices} | {tuple(r)[:3]: r["rows"] for r in counted}
        self._commit(version, found, day, job)
        return found

    def append(self, rows: DataFrame) -> None:
        """Append rows without touching stored ones (not idempotent)."""
        version, counted = self._write(rows)
        self._commit(version, {tuple(r)[:3]: r["rows"] for r in counted}, lambda key: None, "append", replaces=False)

    def merge_predictions(self, predictions: DataFrame) -> None:
        """Set ``retention_predict`` on stored rows matching the predictions'
        player key and install date; every other row stays as it is.

        Only the slices the predictions touch are read and written anew. A key
        that is predicted more than once raises before anything is written.
        """
        preds = predictions.select(*MEMBER_KEY, F.col("retention_predict").cast("int").alias("_new"), F.lit(True).alias("_hit"))
        slices = [r[0] for r in preds.select(_slice_name()).distinct().collect()]
        if not slices:
            return
        if not preds.dropna(subset=MEMBER_KEY).groupBy(*MEMBER_KEY).count().where("count > 1").isEmpty():
            raise ValueError("predictions hold a player key and install date more than once")
        merged = self.read().where(_slice_name().isin(slices)).join(preds, MEMBER_KEY, "left").withColumn(
            "retention_predict", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("retention_predict"))
        )
        built = {tuple(r)[:3]: r["built_on"] for r in self.live_slices().groupBy(*REPORT_PARTITIONS).agg(F.min("built_on").alias("built_on")).collect()}
        version, counted = self._write(merged)
        self._commit(version, {tuple(r)[:3]: r["rows"] for r in counted}, built.get, "predictions")
