"""Pipe-delimited exports of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlab.schemas import REPORT

# Spelling of a missing value in exports, distinct from an empty text.
NULL_TEXT = "\\N"
CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Report rows from a pipe-delimited export, with the declared report schema."""
    return spark.read.schema(REPORT).options(**CSV_OPTIONS).csv(path)


def write_report_csv(rows: DataFrame, path: str) -> None:
    """Export report rows in the format :func:`read_report_csv` reads."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    rows.select(*REPORT.fieldNames()).write.mode("errorifexists").options(**opts).csv(path)
