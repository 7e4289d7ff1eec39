"""Log probabilities of texts under a log-bilinear language model.

The model predicts each word from the one before it.  Words fall into a fixed
number of classes: the most frequent words have one each, the others share
classes by how they begin and end.  A log-bilinear network gives the
probability of the next class, and a word's count its share of the class, so
the probabilities of all words sum to one.

The network is trained with noise-contrastive estimation.  Its objective needs
only how often each class follows each other one, which Spark counts over the
whole corpus; the training itself is a few hundred matrix products on a table
of fixed size.  The same products give the log probabilities of every class
after every other at once, and scoring looks them up.

Word counts cover the whole vocabulary.  The most frequent words' counts go to
the tasks as a table of fixed size; the other words of a text meet their counts
in a join, which no word can make uneven, for the frequent ones are not in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import Texts, find_words, hash_words, map_texts, per_text, text_blocks
from .frequent import most_frequent
from .logistic import sigmoid

OWN_CLASS = 255
SHAPES = 256
CLASSES = 1 + OWN_CLASS + SHAPES
HEAD = 1 << 17
DIMENSIONS = 32
NOISE = 10
END = 0

COLUMNS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("head_known", T.LongType()), T.StructField("head_counts", T.DoubleType()),
    T.StructField("head_score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType())),
])


class LanguageModel(NamedTuple):
    """What scoring needs.

    ``counts`` (word, n) has every training word; ``words`` to ``classes``
    describe the most frequent ones, sorted by hash; ``follows`` has log10
    probabilities of classes after classes, ``shares`` log10 of each class's
    size; texts, tokens and distinct are the training totals, ends included.
    """

    counts: DataFrame
    words: np.ndarray
    seen: np.ndarray
    classes: np.ndarray
    follows: np.ndarray
    shares: np.ndarray
    texts: int
    tokens: int
    distinct: int


def shapes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A class for each word from its first and last byte (A-Z as a-z)."""
    low = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data).astype(np.int64)
    return (low[starts] * 37 + low[ends - 1] * 101) % SHAPES


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each lower-cased word (as a hash) occurs in all texts, with its shape."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, texts in text_blocks(batch.column(0)):
                words = find_words(texts)
                hashes, at, n = np.unique(hash_words(texts, words), return_index=True, return_counts=True)
                found.append((hashes, n, shapes(texts, words.starts[at], words.ends[at])))
            if found:
                hashes, n, shape = map(np.concatenate, zip(*found))
                order = np.argsort(hashes)
                hashes, n, shape = hashes[order], n[order], shape[order]
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                n = np.add.reduceat(n, first) if len(first) else n
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(n), pa.array(shape[first].astype(np.int32))], names=["word", "n", "shape"])

    return docs.select(text).mapInArrow(count, "word long, n long, shape int").groupBy("word").agg(F.sum("n").alias("n"), F.first("shape").alias("shape"))


def locate(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def class_sequence(texts: Texts, words: np.ndarray, classes: np.ndarray) -> tuple:
    """Classes of all tokens, each text's end included; the words, their hashes and places in ``words``; tokens' bounds."""
    found = find_words(texts)
    hashes = hash_words(texts, found)
    at = locate(words, hashes)
    kind = 1 + OWN_CLASS + shapes(texts, found.starts, found.ends)
    kind[at >= 0] = classes[at[at >= 0]]
    return np.insert(kind, found.first[1:], END), found, hashes, at, found.first + np.arange(len(found.first))


def train(pairs: np.ndarray, steps: int = 400, rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """Log10 probability of each class (column) after each class (row), from how often each pair occurs.

    Noise-contrastive estimation tells the corpus's pairs from pairs whose
    second class is drawn by frequency; the expectation over both is exact, so
    the result does not depend on sampling.
    """
    size = len(pairs)
    pairs = pairs / max(pairs.sum(), 1)
    noise = (pairs.sum(0) + 1e-7) / (pairs.sum() + 1e-7 * size)
    context = pairs.sum(1, keepdims=True)
    drawn = NOISE * context * noise
    rng = np.random.default_rng(seed)
    at = [rng.normal(0, 0.1, (size, DIMENSIONS)), rng.normal(0, 0.1, (size, DIMENSIONS)), np.log(noise)]
    mean, spread = [np.zeros_like(x) for x in at], [np.zeros_like(x) for x in at]
    for step in range(1, steps + 1):
        inputs, outputs, bias = at
        real = sigmoid(inputs @ outputs.T + bias - np.log(NOISE * noise))
        pull = (drawn * real - pairs * (1 - real)) / (context + 1e-5)
        for k, slope in enumerate((pull @ outputs, pull.T @ inputs / 10, pull.sum(0) / 10)):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            at[k] = at[k] - rate * min(1, 2 - 2 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    scores = at[0] @ at[1].T + at[2]
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Counts and trains over every text of ``docs``; null and empty texts count as an end alone."""
    counts = count_words(docs, text).checkpoint()
    head = most_frequent(counts, "word", HEAD).toPandas()
    groups = counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    texts = docs.count()
    classes = np.where(np.arange(len(head)) < OWN_CLASS, 1 + np.arange(len(head)), 1 + OWN_CLASS + head["shape"].to_numpy(int))
    sizes = np.ones(CLASSES)
    np.add.at(sizes, 1 + OWN_CLASS + groups["shape"].to_numpy(int), (groups["n"] + groups["v"]).to_numpy(float))
    own = head[:OWN_CLASS]
    np.subtract.at(sizes, 1 + OWN_CLASS + own["shape"].to_numpy(int), (own["n"] + 1).to_numpy(float))
    order = np.argsort(head["word"].to_numpy(np.int64).view(np.uint64))
    words, classes = head["word"].to_numpy(np.int64).view(np.uint64)[order], classes[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            for _, _, block in text_blocks(batch.column(0)):
                kinds = class_sequence(block, words, classes)[0]
                total += np.bincount(np.append(END, kinds[:-1]) * CLASSES + kinds, minlength=CLASSES**2)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    cells = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES**2)
    pairs[cells["cell"].to_numpy(int)] = cells["n"]
    return LanguageModel(counts, words, head["n"].to_numpy(np.int64)[order], classes, train(pairs.reshape(CLASSES, CLASSES)).astype(np.float32),
                         np.log10(sizes), texts, int(groups["n"].sum()) + texts, int(groups["v"].sum()) + (texts > 0))


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to the rows of ``docs``, in place of the text.

    Tokens are the words and one end.  base_score adds up log10 of each
    token's smoothed share of the training tokens, score the model's log10
    probabilities.  A null or empty text is an end alone.  A column of
    ``docs`` named like a new one is replaced; ``docs`` needs one that stays.
    """
    _, words, seen, classes, follows, shares, ends, tokens, distinct = model
    known = np.append(np.log10(seen + 1.0), 0)

    def compute(texts: Texts) -> list:
        kinds, found, hashes, at, first = class_sequence(texts, words, classes)
        before = np.append(END, kinds[:-1])
        count = known[at]
        within = np.where(kinds > OWN_CLASS, -shares[kinds], 0)
        inside = np.where(np.delete(kinds, first[1:] - 1) > OWN_CLASS, count, 0)
        score = per_text(follows[before, kinds] + within, first) + per_text(inside, found.first)
        rare = np.flatnonzero(at < 0)
        offsets = np.searchsorted(rare, found.first).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rare].view(np.int64)))
        return [np.diff(first), per_text(at >= 0, found.first), per_text(count, found.first) + np.log10(ends + 1), score, lists]

    keep = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    scored = map_texts(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")), "text", compute, COLUMNS).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    least = int(seen.min()) if len(seen) == HEAD else 1 << 62
    tail = (scored.select("row", F.explode("rare").alias("word")).join(model.counts.where(F.col("n") <= least), "word")
            .groupBy("row").agg(F.count("*").alias("tail_known"), F.sum(F.log10(F.col("n") + 1)).alias("tail_counts")))
    rest = F.coalesce("tail_counts", F.lit(0.0))
    return scored.join(tail, "row", "left").select(
        "kept.*", "n_tokens",
        (F.col("head_known") + F.coalesce("tail_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_counts") + rest - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("head_score") + rest).alias("score"))
