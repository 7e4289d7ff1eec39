import os
import uuid

import pytest
from pyspark.sql import types as T

from helpers import assert_same_rows
from retainlab.plans import build, build_sql
from retainlab.plans.params import bound_cohort
from retainlab.sources.csv import read_report_csv, write_report_csv
from retainlab.sources.tables import SchemaMismatch, check_schema, read_table


def test_schema_drift_fails(spark, sf0001):
    read_table(spark, sf0001, "play_levels", verify=True)
    drifted = T.StructType([T.StructField("user_id", T.StringType())])
    with pytest.raises(SchemaMismatch):
        check_schema(drifted, read_table(spark, sf0001, "play_levels").schema, "play_levels")


def test_bound_parameters_match_literally(spark, sf001):
    installs = build.load_installs(spark, sf001)
    ok = bound_cohort(spark, installs, {"app": "word_trek", "language": "En", "install_date": "2026-03-15"})
    assert_same_rows(ok, build_sql.COHORT_SELECT_SQL, sf001)
    for app in ("word_trek'", "word_tre_", "word%"):
        assert bound_cohort(spark, installs, {"app": app, "language": "En", "install_date": "2026-03-15"}).count() == 0
    with pytest.raises(Exception):
        bound_cohort(spark, installs, {"app": "word_trek", "install_date": "2026-03-15"}).count()


def test_csv_export_round_trip(spark, odd, scratch_dir):
    rows = build.cohort_build_all_rows(spark, odd)
    path = os.path.join(scratch_dir, "export")
    write_report_csv(rows, path)
    assert_same_rows(read_report_csv(spark, path), build_sql.COHORT_BUILD_ALL_SQL, odd)
