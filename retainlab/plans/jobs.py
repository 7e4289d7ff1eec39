"""Build jobs that store what they build.

``retention_table_job`` builds one cohort, replaces its stored slice and
records the install keys left out as conflicting; ``cohort_build_all_job``
builds every cohort in one pass over each log and writes the whole
partitioned report table; ``install_validation_job`` writes the clean install
table and the rejects next to its report. Each run writes below a fresh
folder of the session's checkpoint root unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from retainlab.functions.columns import as_date
from retainlab.operators import cohort as cohort_ops
from retainlab.plans.build import (
    DEFAULT_APP,
    DEFAULT_DATE,
    DEFAULT_LANGUAGE,
    WINDOW_DAYS,
    cohort_build_all_rows,
    load_installs,
    retention_table_rows,
)
from retainlab.plans.pipeline import new_run_root
from retainlab.plans.storage import ReportStore
from retainlab.schemas import STORE_PLATFORMS
from retainlab.session import materialize
from retainlab.sources.tables import read_tables


def _root(spark, job, root):
    return root or new_run_root(spark, job)


def retention_table_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE,
                        days=WINDOW_DAYS, root: str | None = None):
    """Build one cohort's report, store it as its slice, and record conflicting install keys."""
    root = _root(spark, "retention_table", root)
    read_tables(spark, data_dir, verify=True)  # fail early on a schema that drifted
    rows = materialize(retention_table_rows(spark, data_dir, install_date=install_date, app=app, language=language, days=days))
    ReportStore(spark, root + "/report").replace_slice(rows, install_date, app, language, job="retention_table")
    d = as_date(install_date)
    installs = load_installs(spark, data_dir).where(
        (F.col("install_date") == F.lit(d)) & (F.col("app_name") == app) & (F.col("puzzle_language") == language)
        & F.col("platform").isin(STORE_PLATFORMS)
    )
    cohort_ops.conflicting_installs(installs).write.mode("overwrite").parquet(root + "/conflicting_installs")
    return rows


def cohort_build_all_job(spark, data_dir, *, days=WINDOW_DAYS, root: str | None = None):
    """Build every cohort in one pass and write the partitioned report table."""
    root = _root(spark, "cohort_build_all", root)
    store = ReportStore(spark, root + "/report")
    store.replace_slices(cohort_build_all_rows(spark, data_dir, days=days), [], job="cohort_build_all")
    return store.read()


def install_validation_job(spark, data_dir, *, root: str | None = None):
    """Report repeated install groups; write the clean install table and the rejects."""
    root = _root(spark, "installs", root)
    installs = load_installs(spark, data_dir)
    cohort_ops.clean_installs(installs).write.mode("overwrite").parquet(root + "/clean_installs")
    cohort_ops.conflicting_installs(installs).write.mode("overwrite").parquet(root + "/rejected_installs")
    return cohort_ops.install_validation(installs)



