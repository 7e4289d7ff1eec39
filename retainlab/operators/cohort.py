"""Install validation and cohort selection.

The install table promises nothing: a player key and install date may repeat,
identically or with different values. Identical repeats collapse to one row;
groups whose rows differ are conflicts and are kept out of every cohort.
All of it is one grouped aggregation on the key and install date, with
partial (map-side) aggregation, so repeated keys never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date
from retainlab.schemas import INSTALLS, MEMBER_KEY, STORE_PLATFORMS

_VALUE_COLUMNS = [c for c in INSTALLS.fieldNames() if c not in MEMBER_KEY]


def _install_groups(installs: DataFrame) -> DataFrame:
    """One row per key and install date (NULLs grouped together) with the
    smallest and largest value row and the row count."""
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    return installs.groupBy(*MEMBER_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )


def install_validation(installs: DataFrame) -> DataFrame:
    """Groups holding more than one row, marked 'repeat' (all rows identical)
    or 'conflict' (rows differ in some column)."""
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    return (
        installs.groupBy(*MEMBER_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(values).alias("n_distinct"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("status", F.when(F.col("n_distinct") == 1, "repeat").otherwise("conflict"))
    )


def clean_installs(installs: DataFrame) -> DataFrame:
    """One row per key and install date whose rows all agree; conflicts removed."""
    g = _install_groups(installs)
    return g.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(*MEMBER_KEY, "_lo.*")


def conflicting_installs(installs: DataFrame) -> DataFrame:
    """All install rows of the groups whose rows differ, for a rejects table."""
    g = _install_groups(installs).where(~F.col("_lo").eqNullSafe(F.col("_hi")))
    keys = g.select(*MEMBER_KEY)
    cond = [installs[c].eqNullSafe(keys[c]) for c in MEMBER_KEY]
    return installs.join(keys, cond, "left_semi").withColumn("reason", F.lit("conflicting install rows"))


def _eq(col: str, value) -> Column:
    return F.col(col) == F.lit(value)


def cohort_members(
    installs: DataFrame,
    *,
    install_date=None,
    app: str | None = None,
    language: str | None = None,
    date_range: tuple | None = None,
) -> DataFrame:
    """Cohort members: clean install rows on a store platform with ``bias = 'true'``.

    ``install_date``, ``date_range`` (inclusive), ``app`` and ``language``
    narrow the cohorts when given;
    comparisons are exact, so case and blanks matter and NULL never matches.
    Filters on key columns sit before the grouping so they reach the scan.
    """
    cond = F.col("platform").isin(STORE_PLATFORMS) & F.col("app_name").isNotNull()
    cond &= F.col("puzzle_language").isNotNull() & F.col("install_date").isNotNull()
    cond &= F.col("user_id").isNotNull()
    if install_date is not None:
        cond &= _eq("install_date", as_date(install_date))
    if date_range is not None:
        cond &= F.col("install_date").between(F.lit(as_date(date_range[0])), F.lit(as_date(date_range[1])))
    if app is not None:
        cond &= _eq("app_name", app)
    if language is not None:
        cond &= _eq("puzzle_language", language)
    return (
        clean_installs(installs.where(cond))
        .where(F.col("bias") == "true")
        .select(*MEMBER_KEY, "first_nation", "first_iap_date")
    )
