"""From raw documents to token ids: the cleaning stages of a training corpus.

Each stage takes the documents that the one before it left and returns those
it keeps; the last one adds token ids.  :func:`run` writes each stage's result
below the session's checkpoint folder and reads it back, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm import bpe, contamination, disclosure, language, similarity
from retainlab.session import state_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return language.identify_languages(packed, language.fit_languages(docs)).where(~F.col("rejected")).select("row.*")


def told_apart(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, each with a ``place`` of its own, for document ids may repeat or be null.

    A row read from a file has its place there.  Other rows are written first,
    with numbers, for numbers given anew at each read could differ.
    """
    row = F.struct(*docs.columns).alias("row")
    if "_metadata" not in docs.columns:
        try:
            return docs.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("place"), row)
        except AnalysisException:
            pass
    path = state_path(spark, "corpus_pipeline", uuid.uuid4().hex, "rows")
    docs.select(F.monotonically_increasing_id().alias("place"), row).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the least document id."""
    rows = told_apart(spark, docs)
    groups = similarity.similar_groups(rows.select("place", "row.text"), words=5, percent=80, key="place")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")
    kept = groups.join(rows.select("place", "row.doc_id"), "place").groupBy("component_id").agg(F.min(order).alias("first")).select("first.place")
    return rows.join(kept, "place", "left_semi").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table in ``folder``."""
    rows = told_apart(spark, docs)
    leaks = contamination.find_contamination(rows.select("place", "row.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), key="place")
    return rows.join(leaks.select("place").distinct(), "place", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and what reveals it replaced."""
    return disclosure.sanitise(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids and the text decoded from them."""
    return bpe.encode_texts(spark, docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, made = spark.read.parquet(f"{folder}/documents.parquet"), uuid.uuid4().hex
    for name, stage in STAGES:
        path = state_path(spark, "corpus_pipeline", made, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
