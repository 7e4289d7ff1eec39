"""Reports over a folder of corpus tables: each applies one operator of this package to a whole table.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, bpe, chat, contamination, disclosure, hosts, language, likelihood, negatives, packing, quality, similarity, toxicity

# Which hosts and paths the URL report allows and blocks.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group they form by 90 % similarity of their three-word shingles."""
    return similarity.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model that has not seen a seventh of them."""
    docs = _table(spark, folder, "documents").select("doc_id", held_out(7, 2).alias("held_out"), "text")
    return likelihood.score_texts(docs, likelihood.fit_language_model(docs.where(~F.col("held_out"))))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind and the places, as text and as a digest of the plain patterns."""
    found = disclosure.find_disclosures(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, disclosure.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *(count(k).alias(f"n_{disclosure.KINDS[k]}") for k in range(4)),
                        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    encoded = bpe.encode_texts(spark, _table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with their place and how many words were edited."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages by :data:`URL_RULES` and, beyond them, by their host's standing."""
    return hosts.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents, learned from four fifths of those whose language is known."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out(5, 0))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model)


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that are not the beginning of another one, as chat text."""
    return chat.render_chats(_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside a held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", held_out(4, 2).alias("held_out"), "text")
    letters = toxicity.fit_letters(docs)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out(4, 2)), letters)
    return toxicity.score_toxicity(docs, model, letters)


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with the labels of every seventh one moved on by one."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    label = F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), F.when(finite, negatives.scaled("embedding")).alias("embedding"))
    return negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' pieces with their place in training sequences of 2048 tokens."""
    packed = packing.pack_texts(_table(spark, folder, "documents").select("doc_id", "text"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in all documents."""
    return alignment.align_tokens(_table(spark, folder, "documents"))
