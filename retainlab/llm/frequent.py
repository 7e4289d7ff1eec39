"""The most frequent of many counted things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts are told apart in steps of 2 ** (1 / 32), about 2 %.
STEPS = 32


def most_frequent(counts: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows of ``counts`` with the greatest ``n``, in that order; ties by ``key``.

    ``counts`` is read twice, so it should be stored.  The first pass finds the
    step of counts in which the list ends.  The second sorts only the rows from
    that step on, so what tasks send does not grow with their number.
    """
    step = F.floor(F.log2("n") * STEPS)
    least, found = 0, 0
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        least, found = r["step"], found + r["rows"]
        if found >= most:
            break
    return counts.where(step >= least).orderBy(F.desc("n"), key).limit(most)
