"""Language predictions on documents the centroids were not learned from."""

import os

from pyspark.sql import functions as F

from retainlab.llm.language import fit_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string"


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null and text rlike '[a-z]'")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = identify_languages(docs.where(held), fit_languages(docs.where(~held)))
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_odd_rows(spark):
    learned = [(k, text, lang) for k in range(10) for text, lang in [(f"the house and the garden {k}", "en"), (f"das Haus und der Garten {k}", "de")]]
    learned = [(k, *row[1:]) for k, row in enumerate(learned)] + [(None, "x", "en"), (90, None, "en"), (91, "x", None)]
    model = fit_languages(spark.createDataFrame(learned, SCHEMA))
    texts = [None, "", "123 !?", "der Garten und das Haus", "the garden", "東京" * 50]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, distance double")
    got = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert [got[k]["lang_pred"] for k in range(5)] == ["und", "und", "und", "de", "en"]
    assert [got[k]["rejected"] for k in range(6)] == [True, True, True, False, False, True]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = fit_languages(spark.createDataFrame([], SCHEMA))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
