"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import Texts, map_texts


def sample_labels(labelled: DataFrame, key: str, label: str, per_label: int) -> list:
    """At most ``per_label`` rows of each label, picked by a hash of the key, with the label's row count.

    Rows with a null key or label are left out and a repeated key counts once.
    Each task keeps only its own first rows of a label before any shuffle, so
    a label that holds most rows does not meet in one task.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label is not null")
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    seen = {r["key"]: (r["key"], r["label"], counts[r["label"]]) for r in first.collect()}
    return sorted(seen.values(), key=lambda r: str(r[0]))


def feature_rows(docs: DataFrame, key: str, text: str, sample: list, compute: Callable[[Texts], Iterable[np.ndarray]]) -> tuple[list, list, np.ndarray]:
    """Feature vectors, labels and row weights of the sampled documents.

    The sample is bounded, so it is sent to the tasks; they return only the
    sampled documents' vectors.
    """
    spark = docs.sparkSession
    labels = {k: (label, n) for k, label, n in sample}
    kind = docs.schema[key].dataType
    keys = spark.createDataFrame([(k,) for k in labels], T.StructType([T.StructField("key", kind)]))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(keys), "key")
    vectors = map_texts(chosen, "text", lambda t: [[x.astype(np.float32).tobytes() for x in compute(t)]],
                        T.StructType([T.StructField("vector", T.BinaryType())]))
    rows = sorted({r["key"]: bytes(r["vector"]) for r in vectors.collect()}.items(), key=lambda r: str(r[0]))
    found = [labels[k] for k, _ in rows]
    many: dict = {}
    for label, _ in found:
        many[label] = many.get(label, 0) + 1
    return [np.frombuffer(v, np.float32) for _, v in rows], [label for label, _ in found], np.array([n / many[label] for label, n in found])
