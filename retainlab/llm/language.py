"""Language identification by nearest centroid.

A text is a vector of hashed character n-gram counts, dampened, weighted by
inverse document frequency and scaled to length one.  Each language has a few
centroids, found by clustering the vectors of its sampled documents, so a
language may hold several kinds of text.  The language of the most similar
centroid (by cosine) wins; a text that is far from every centroid is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import Texts, map_texts
from .labelled import feature_rows, sample_labels

BUCKETS = 4096
CLUSTERS = 3
NEAREST = 0.06
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
LOWER[[k for k in range(128) if not chr(k).isalpha()]] = 32
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True

COLUMNS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])


class Centroids(NamedTuple):
    """Language names, their centroids (rows of length one, with the language's index) and the features' weights."""

    languages: list
    centres: np.ndarray
    owner: np.ndarray
    rarity: np.ndarray


def ngram_counts(texts: Texts) -> np.ndarray:
    """Counts of hashed 2- and 3-byte n-grams, one row a text.

    Latin capitals (accented ones too) count as small letters, ASCII marks and digits as spaces.
    """
    data, bounds = LOWER[texts.data], texts.bounds
    data[1:] += np.uint32(32) * ((texts.data[:-1] == 0xC3) & (texts.data[1:] >= 0x80) & (texts.data[1:] < 0x9F))
    n, counts = len(bounds) - 1, 0
    text = np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))
    code = data + np.uint32(1)
    for k in (1, 2):
        code = code[:-1] * np.uint32(0x01000193) + data[k:] + np.uint32(1)
        if not len(code):
            break
        inside = (text[: len(code)] == text[k:]) & ((data[: len(code)] != 32) | (data[1 : len(code) + 1] != 32)) & (data[k - 1 : -1] + data[k:] != 64)
        bucket = ((code ^ (code >> np.uint32(13))) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts = counts + np.bincount((text[: len(code)] + bucket)[inside], minlength=n * BUCKETS)
    return np.broadcast_to(counts, n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-9)


def parts(texts: Texts, rows: int = 128):
    for k in range(0, len(texts.bounds) - 1, rows):
        bounds = texts.bounds[k : k + rows + 1]
        yield Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def cluster(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Centroids of length one by k-means on the cosine, begun from rows far from each other."""
    centres = unit(rows.mean(0, keepdims=True))
    for _ in range(min(k, len(rows)) - 1):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(1))]])
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(1)
        centres = unit(np.stack([rows[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def fit_languages(docs: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text", per_language: int = 500, clusters: int = CLUSTERS) -> Centroids:
    """Centroids learned from documents with a known language, at most ``per_language`` of each.

    Rows whose language, key or text is null or empty teach nothing.
    """
    sample = sample_labels(docs.where(F.length(text) > 0), key, lang, per_language)
    rows, found, _ = feature_rows(docs, key, text, sample, lambda t: (x for p in parts(t) for x in ngram_counts(p)))
    if not found:
        return Centroids([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, int), np.ones(BUCKETS, np.float32))
    rows = np.stack(rows)
    rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    rows, languages, found = unit(np.log1p(rows) * rarity), sorted(set(found)), np.array(found)
    centres = [cluster(rows[found == name], clusters) for name in languages]
    return Centroids(languages, np.vstack(centres).astype(np.float32), np.repeat(np.arange(len(languages)), list(map(len, centres))), rarity)


def has_letters(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    seen = np.concatenate([[0], np.cumsum(ASCII_LETTER[texts.data])])
    found = seen[texts.bounds[1:]] > seen[texts.bounds[:-1]]
    for k in np.flatnonzero(~found & (np.diff(texts.bounds) > 0)).tolist():
        found[k] = any(map(str.isalpha, texts.data[texts.bounds[k] : texts.bounds[k + 1]].tobytes().decode("utf-8", "replace")))
    return found


def identify_languages(docs: DataFrame, model: Centroids, text: str = "text", nearest: float = NEAREST) -> DataFrame:
    """Add lang_pred, score and rejected to the rows of ``docs``, in place of the text.

    score is the cosine with the nearest centroid, 0 to 1.  A text without a
    letter (null and empty ones too) is ``und``, scores 0 and is rejected; a
    text whose score is under ``nearest`` keeps its nearest language and is
    rejected.  Equally near centroids: the first language by name.  A column
    of ``docs`` named like a new one is replaced.
    """

    def compute(texts: Texts) -> list:
        letters, names, scores = has_letters(texts), [], []
        for part in parts(texts):
            if not model.languages:
                names += [UNKNOWN] * (len(part.bounds) - 1)
                scores.append(np.zeros(len(part.bounds) - 1))
                continue
            near = unit(np.log1p(ngram_counts(part)) * model.rarity) @ model.centres.T
            best = near.argmax(1)
            names += [model.languages[k] for k in model.owner[best]]
            scores.append(near[np.arange(len(near)), best])
        score = np.where(letters, np.clip(np.concatenate(scores), 0, 1), 0).astype(float)
        return [[x if ok else UNKNOWN for x, ok in zip(names, letters.tolist())], score, score < nearest]

    return map_texts(docs, text, compute, COLUMNS)
