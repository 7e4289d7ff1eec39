"""Every job that has a relational statement of its result is compared with it,
on the sf0.01 tables and on the odd-rows copy."""

import pytest

from helpers import assert_same_rows
from retainlab.plans import (
    build_sql,
    ingest,
    ingest_sql,
    jobs,
    modeling_sql,
    pipeline,
)

SLOW_PAIRS = [
    (jobs.cohort_build_all_job, build_sql.COHORT_BUILD_ALL_SQL),
    (pipeline.scan_training_window_job, modeling_sql.SCAN_TRAINING_WINDOW_SQL),
    (ingest.ingest_event_logs_job, ingest_sql.INGEST_EVENT_LOGS_SQL),
]


@pytest.mark.parametrize("job,sql", SLOW_PAIRS, ids=["cohort_build_all", "scan_training_window", "ingest_event_logs"])
def test_storing_job_matches_statement(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)
