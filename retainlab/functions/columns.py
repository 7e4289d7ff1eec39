"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date argument (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_offset(ts: Column | str, install_date: Column | str) -> Column:
    """Calendar days from the install date to the event's date."""
    return F.datediff(F.to_date(ts), install_date)


def latest(ts: Column | str, value: Column | str) -> Column:
    """A struct to feed ``max`` so that it returns the value at the latest time.

    NULL values are left out; at equal times the greater value wins.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.struct(F.col(ts) if isinstance(ts, str) else ts, value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def round4(x: Column) -> Column:
    """Round half to even at four decimals, the way NumPy rounds."""
    return F.bround(x, 4)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))


def midnight(date_col: Column, plus_days: int = 0) -> Column:
    """Midnight starting ``date_col + plus_days`` as a timestamp without time zone."""
    return F.date_add(date_col, plus_days).cast("timestamp_ntz")
