"""The cleaning stages, one after the other, over the smallest corpus."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, one_of_each_group, run, without_benchmarks


def test_stages_keep_the_columns_and_the_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage(spark, docs, folder).columns == docs.columns for _, stage in STAGES[:-1])
    done = run(spark, folder)
    assert done.columns == [*docs.columns, "token_ids", "decoded_text"]
    kept = done.count()
    assert 0 < kept <= docs.count()
    assert done.where("text = decoded_text").count() == kept


def test_repeated_and_missing_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    passage = max((r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    one, other = (" ".join(f"{word}{k}" for k in range(30)) for word in ("river", "market"))
    docs = spark.createDataFrame([(7, one), (7, one), (None, one), (5, one), (7, "quite another text under the same id"), (None, other), (None, other), (None, passage)], "doc_id long, text string")
    kept = sorted(map(tuple, one_of_each_group(spark, docs, folder).collect()), key=str)
    assert kept == sorted([(5, one), (7, "quite another text under the same id"), (None, other), (None, passage)], key=str)
    assert sorted(map(tuple, without_benchmarks(spark, docs, folder).collect()), key=str) == sorted(map(tuple, docs.where(F.col("text") != passage).collect()), key=str)


def test_clashing_columns_null_texts_and_empty_tables(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "*", *(F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in ("score", "rejected", "row", "place", "key", "spans", "lang_pred", "_row", "_read")))
    docs.unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string"))).write.parquet(f"{scratch_dir}/in")
    docs = spark.read.parquet(f"{scratch_dir}/in")
    for rows in (docs, docs.limit(0)):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, rows, folder)
            assert kept.columns == docs.columns
            assert kept.where("score <> concat('score of ', doc_id) or row <> concat('row of ', doc_id) or place <> concat('place of ', doc_id)").count() == 0
            assert kept.count() > 0 or not rows.count()
