"""Small hand-built tables for the unit tests. Every row here is made up for
the tests; the players, dates and amounts are not real."""

from __future__ import annotations

import datetime as dt

from retainlab.schemas import INSTALLS, LOGS

D = dt.date(2026, 3, 2)
KEY = (1, "word_trek", "ios", "En")


def ts(day_offset: int, hh=12, mm=0, ss=0) -> dt.datetime:
    return dt.datetime.combine(D + dt.timedelta(days=day_offset), dt.time(hh, mm, ss))


def install_row(user=1, app="word_trek", platform="ios", lang="En", date=D, bias="true", nation="US", iap=None):
    return (user, app, platform, lang, date, bias, nation, iap)


def empty_logs(spark):
    return {n: spark.createDataFrame([], s) for n, s in LOGS.items()}


def tables(spark, installs, **logs):
    out = empty_logs(spark)
    for name, rows in logs.items():
        out[name] = spark.createDataFrame(rows, LOGS[name])
    return spark.createDataFrame(installs, INSTALLS), out


def ev(t, *values, key=KEY, recv=None):
    """One log row: key, ts, level and the log's further columns, recv_ts."""
    return (*key, t, *values, recv or t + dt.timedelta(minutes=5))
