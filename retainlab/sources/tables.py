"""Reading the install table and the event logs with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retainlab.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it is declared with."""


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir`` (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has the declared columns and types."""
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: stored schema {found.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str, *, verify: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``verify`` the file's own schema (Parquet footer metadata only) is
    compared first, and a mismatch raises instead of silently reading NULLs.
    """
    declared = TABLES[name]
    path = table_path(data_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, names=None, *, verify: bool = False) -> dict[str, DataFrame]:
    """Read several tables (all eight by default) into a name → DataFrame map."""
    return {n: read_table(spark, data_dir, n, verify=verify) for n in (names or TABLES)}


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that a job keeps at ``path``; it has no rows before the first write."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
