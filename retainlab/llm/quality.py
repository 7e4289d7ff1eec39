"""Quality rules for documents: counted rules, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-gram
frequencies.  Because each feature is a share of the text's words (or
n-grams), a document's score is the mean weight of what it holds, so scoring
looks weights up in two fixed tables and never builds a feature vector.
Its output is calibrated on held-out labelled rows and compared with a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import Texts, find_words, hash_words, map_texts, mix, per_text, prefix_hashes, span_hashes, window_hashes
from .labelled import feature_rows, sample_labels
from .logistic import fit_calibrated, sigmoid

BUCKETS = 4096
LETTERS = 4
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30
KEEP_FROM = 0.3

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

COLUMNS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()), T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()), T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("quality", T.DoubleType()), T.StructField("kept", T.BooleanType()),
])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each word, whether it stands in a run of ``window`` words that its text holds twice or more."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    covered = np.zeros(len(hashes) + 1, np.int64)
    runs = window_hashes(hashes, window)
    if len(runs):
        at = np.flatnonzero(text[: len(runs)] == text[window - 1 :])
        twice = at[repeated(mix(runs[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1))))]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + window, -1)
    return covered.cumsum()[:-1] > 0


def duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Per text, lines that hold a word and equal an earlier line of the text."""
    data, bounds = texts
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    ends = np.concatenate([breaks, bounds[1:]])
    starts.sort()
    ends.sort()
    text = np.searchsorted(bounds, starts, "right") - 1
    # A line break at the very end of a text opens an empty line there, which the sort above puts at the next text.
    filled = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = mix(span_hashes(prefix_hashes(data), starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(text[again], minlength=len(bounds) - 1)


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's character n-grams, and where each text's begin; none reaches into another text."""
    data = texts.data.astype(np.uint32)
    size = max(0, len(data) - LETTERS + 1)
    codes = np.zeros(size, np.uint32)
    for k in range(LETTERS):
        codes = codes * np.uint32(0x01000193) + data[k : k + size] + np.uint32(1)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    count = np.maximum(np.diff(texts.bounds) - LETTERS + 1, 0)
    first = np.concatenate([[0], np.cumsum(count)])
    return (codes >> np.uint32(20))[np.arange(first[-1]) + np.repeat(texts.bounds[:-1] - first[:-1], count)], first


def frequencies(buckets: np.ndarray, first: np.ndarray, size: int = BUCKETS) -> np.ndarray:
    """One row a text: each bucket's share of the text's values."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    counts = np.bincount(text * size + buckets[first[0] : first[-1]].astype(np.int64), minlength=n * size).reshape(n, size)
    return counts / np.maximum(np.diff(first), 1)[:, None]


def features(texts: Texts) -> np.ndarray:
    words = find_words(texts)
    grams, first = ngram_buckets(texts)
    return np.hstack([frequencies(hash_words(texts, words, lower=False) >> np.uint64(52), words.first), frequencies(grams, first)])


def _in_parts(compute: Callable[[Texts], np.ndarray], rows: int = 64) -> Callable[[Texts], np.ndarray]:
    """Compute dense vectors for a few texts at a time."""
    def run(texts: Texts):
        for k in range(0, len(texts.bounds) - 1, rows):
            bounds = texts.bounds[k : k + rows + 1]
            yield from compute(Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0]))
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                per_label: int = 800) -> tuple[np.ndarray, float]:
    """Calibrated weights of the quality classifier, and its intercept.

    ``labels`` has a row with ``key`` and a 0/1 ``label`` for some documents;
    at most ``per_label`` documents of each label are learned from.  Without
    both labels the result predicts the labels' share for every text.
    """
    rows, found, weights = feature_rows(docs, key, text, sample_labels(labels, key, label, per_label), _in_parts(features))
    if not found:
        return np.zeros(2 * BUCKETS), 0.0
    return fit_calibrated(np.stack(rows), np.array(found, int), weights)


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, rule verdicts and the classifier's verdict for every document.

    Returns ``key``, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 20 words, or over 30 % of
    the words in repeated runs of 8), quality (the probability of label 1) and
    kept.  Null and empty texts have no words and are not kept.  Repeated rows
    are judged one by one; other columns do not matter and are left out.
    """
    weights, intercept = model[0].astype(np.float64), model[1]

    def compute(texts: Texts) -> list:
        words = find_words(texts)
        exact = hash_words(texts, words, lower=False)
        count = np.diff(words.first)
        letters = ~np.isin(texts.data, [9, 10, 11, 12, 13, 32]) & ((texts.data & 0xC0) != 0x80)
        again = per_text(repeated_words(exact, words.first), words.first)
        grams, first = ngram_buckets(texts)
        score = per_text(weights[:BUCKETS][exact >> np.uint64(52)], words.first) / np.maximum(count, 1)
        score += per_text(weights[BUCKETS:][grams], first) / np.maximum(np.diff(first), 1)
        quality = sigmoid(score + intercept)
        failed = (count < MIN_WORDS) | (100 * again > MAX_REPEATED * count)
        return [count, per_text(letters, texts.bounds), per_text(SYMBOLS[texts.data], texts.bounds),
                duplicate_lines(texts, words.starts), again, failed, quality, ~failed & (quality >= keep_from)]

    return map_texts(docs.select(key, F.col(text).alias("text")), "text", compute, COLUMNS)
