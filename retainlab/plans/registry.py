"""Model registry: versioned node tables with one registry row per saved tree.

Node tables are written first, under a fresh model id; the registry row is
appended last and is the commit point, so a crash in between leaves only an
unreferenced node table. Saving again with the same arguments adds a new
version. "Latest" is the greatest training end, then the greatest version,
per app and language, optionally as of a date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.functions.columns import as_date
from retainlab.operators import tree as tree_ops

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("puzzle_language", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("train_start", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_leaf_nodes", T.IntegerType()),
        T.StructField("mean_test_auc", T.DoubleType()),
        T.StructField("train_accuracy", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("model_id", T.StringType()),
    ]
)
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields if f.name not in ("version", "model_id")]


def model_name(train_end) -> str:
    """A model is named after its last training date and the window length."""
    return f"{as_date(train_end).isoformat()}(56)"


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry_path = self.root + "/registry"
        self.nodes_path = self.root + "/nodes"

    def entries(self):
        try:
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], REGISTRY_SCHEMA)
            raise

    def register(self, tree: tree_ops.Tree, *, app: str, language: str, **entry) -> Row:
        """Store one tree and its registry row; see :meth:`register_all`."""
        return self.register_all([(tree, {"app_name": app, "puzzle_language": language, **entry})])[0]

    def register_all(self, models: list[tuple[tree_ops.Tree, dict]]) -> list[Row]:
        """Store the trees' node tables, then append their registry rows; returns those rows.

        Each tree comes with its registry columns; those left out are NULL. A
        model without a ``name`` is named after its last training date. All
        trees are written together, so their number hardly matters.
        """
        if not models:
            return []
        nodes = [(uuid.uuid4().hex, tree, entry) for tree, entry in models]
        columns = ["model_id", *tree_ops.NODE_SCHEMA.fieldNames()]
        table = self.spark.createDataFrame(
            [(mid, *row) for mid, tree, _ in nodes for row in tree_ops.node_rows(tree)],
            T.StructType([T.StructField("model_id", T.StringType()), *tree_ops.NODE_SCHEMA.fields]),
        ).select(*columns)
        table.coalesce(1).write.mode("append").partitionBy("model_id").parquet(self.nodes_path)
        key = ("app_name", "puzzle_language", "train_end")
        versions = {tuple(r[k] for k in key): r["v"] for r in self.entries().groupBy(*key).agg(F.max("version").alias("v")).collect()}
        rows = []
        for mid, _, entry in nodes:
            entry = {**entry, **{k: as_date(entry[k]) if entry.get(k) else None for k in ("train_start", "train_end")}}
            same = tuple(entry[k] for k in key)
            versions[same] = versions.get(same, 0) + 1
            name = entry.pop("name", None) or (model_name(entry["train_end"]) if entry["train_end"] else "bootstrap")
            entry |= {"model_name": name, "version": versions[same], "model_id": mid}
            rows.append(Row(**{c: entry.get(c) for c in REGISTRY_SCHEMA.fieldNames()}))
        self.spark.createDataFrame(rows, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self.registry_path)
        return rows

    def latest_entry(self, app: str, language: str, as_of=None):
        """The registry row in use for an app and language (None when there is none)."""
        return self._ordered(app, language, as_of).limit(1)

    def recent_entries(self, app: str, language: str, n: int = 2, as_of=None) -> list[Row]:
        """The ``n`` newest registry rows of an app and language, newest first."""
        return self._ordered(app, language, as_of).limit(n).collect()

    def _ordered(self, app: str, language: str, as_of=None):
        e = self.entries().where((F.col("app_name") == app) & (F.col("puzzle_language") == language))
        if as_of is not None:
            e = e.where(F.col("train_end").isNull() | (F.col("train_end") <= F.lit(as_date(as_of))))
        return e.orderBy(F.desc_nulls_last("train_end"), F.desc("version"))

    def load(self, model_id: str) -> tree_ops.Tree:
        rows = self.spark.read.parquet(self.nodes_path).where(F.col("model_id") == model_id).collect()
        return tree_ops.tree_from_rows(rows)

    def latest(self, app: str, language: str, as_of=None) -> tuple[Row, tree_ops.Tree] | None:
        r = self.latest_entry(app, language, as_of).first()
        if r is None:
            return None
        return r, self.load(r["model_id"])


def seed_bootstrap(registry: ModelRegistry, app: str, language: str) -> Row:
    """Register the hand-made stand-in tree so a first run has a model to use."""
    return registry.register(tree_ops.BOOTSTRAP_TREE, app=app, language=language, name="bootstrap",
                             max_depth=1, max_leaf_nodes=2)

