"""Cohort selection as SQL with typed, bound parameters.

Values are passed as named parameters, never pasted into the text, so a
quote, percent sign or underscore is matched literally, and a missing
parameter is an error rather than a NULL that silently matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlab.functions.columns import as_date
from retainlab.operators.cohort import clean_installs
from retainlab.plans.build import DEFAULT_APP, DEFAULT_DATE, DEFAULT_LANGUAGE, load_installs

# The cohort filter over clean install rows; :app, :language and :install_date are bound.
COHORT_QUERY = """
SELECT user_id, app_name, platform, puzzle_language, install_date, first_nation, first_iap_date
FROM {installs}
WHERE app_name = :app
  AND puzzle_language = :language
  AND install_date = :install_date
  AND platform IN ('googleplay', 'ios')
  AND bias = 'true'
  AND user_id IS NOT NULL
"""


def bound_cohort(spark: SparkSession, installs: DataFrame, params: dict) -> DataFrame:
    """Run :data:`COHORT_QUERY` with ``params`` bound (``install_date`` as a date)."""
    args = dict(params)
    if "install_date" in args:
        args["install_date"] = as_date(args["install_date"])
    return spark.sql(COHORT_QUERY, args=args, installs=clean_installs(installs))


def bound_parameter_query_job(spark, data_dir, *, install_date=DEFAULT_DATE, app=DEFAULT_APP, language=DEFAULT_LANGUAGE):
    """Cohort members selected with bound parameters."""
    return bound_cohort(spark, load_installs(spark, data_dir), {"app": app, "language": language, "install_date": install_date})
