"""Toxicity scores of texts whose words may be disguised.

Writers hide words behind look-alike characters (``1d10t``), drawn-out letters
(``stuuupid``) and spaces between letters (``m o r o n``).  Each suspicious
stretch becomes a lattice: every character may stand for itself, for a letter
it looks like, for a repeat of the letter before it or for a separator.  The
Viterbi path under a character language model and the cost of each disguise is
the restored word.  Plain words have a single path and stay as they are, so
only suspicious ones are decoded.

Between spaced-out letters a space may also end a word.  Letter triples alone
would break words too often, so there the corpus's frequent words count by how
often they occur, and others by their letters.

The character model counts letter triples of the whole corpus.  The score is a
calibrated logistic regression on hashed words and word beginnings of restored
texts: those that mark labelled toxic documents, as shares of a text's words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import LOWER_KEYS, SPACE, Texts, find_words, hash_words, map_texts, per_text, prefix_hashes, span_hashes, text_blocks, without_marks
from .frequent import most_frequent
from .labelled import feature_rows, sample_labels
from .logistic import base_rate, fit_weights, held_out_scale, sigmoid

BUCKETS = 1 << 20
TELLING = 3000
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.3

# Letters that a character is used for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Log10 costs of a look-alike, a repeated letter, a mark between letters and a look-alike that stands for nothing.
DISGUISE, REPEAT, SEPARATE, DROP = -0.7, -0.3, -0.7, -4.0
# How many words are known by frequency, and the log10 cost of another one among spaced-out letters.
WORDS, UNKNOWN = 1 << 17, -2.0

MARKS = "0123456789@$!|+*._~^#-"
PARTS = re.compile(r"[A-Za-z0-9@$!|+*._~^# -]+|.", re.DOTALL)
DRAWN_OUT = re.compile(r"([a-z])\1\1+")
REMEMBERED = 40
LETTER = np.zeros(256, np.int64)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)

COLUMNS = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


class Spelling(NamedTuple):
    """Log10 probabilities [a, b, c] that letter c follows a and b (0 is whatever is no ASCII letter), and of frequent words."""

    letters: np.ndarray
    words: dict[str, float]


def fit_letters(docs: DataFrame, text: str = "text") -> Spelling:
    """Counts letter triples and words of ASCII letters over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for _, _, texts in text_blocks(batch.column(0)):
                x = LETTER[texts.data]
                if len(x) > 2:
                    total += np.bincount((x[:-2] * 27 + x[1:-1]) * 27 + x[2:], minlength=27**3)
                plain = without_marks(texts)
                words, other = find_words(plain), np.append(0, np.cumsum(x == 0))
                _, at, n = np.unique(hash_words(plain, words), return_index=True, return_counts=True)
                starts, ends = words.starts[at], words.ends[at]
                spelled, raw = other[starts] == other[ends], plain.data.tobytes().lower()
                found = [raw[i:j].decode() for i, j in zip(starts[spelled].tolist(), ends[spelled].tolist())]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64()), pa.array(found, pa.string()), pa.array(n[spelled])], names=["cell", "word", "n"])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.nulls(len(cells), pa.string()), pa.array(total[cells])], names=["cell", "word", "n"])

    seen = docs.select(text).mapInArrow(count, "cell long, word string, n long").groupBy("cell", "word").agg(F.sum("n").alias("n")).checkpoint()
    counts = np.full(27**3, 0.1)
    for r in seen.where("cell is not null").collect():
        counts[r["cell"]] += r["n"]
    counts = counts.reshape(27, 27, 27)
    words = seen.where("word is not null")
    total = words.agg(F.sum("n")).first()[0]
    frequent = {r["word"]: math.log10(r["n"] / total) for r in most_frequent(words, "word", WORDS).collect()}
    return Spelling(np.log10(counts / counts.sum(2, keepdims=True)).astype(np.float32), frequent)


class Restorer:
    """Viterbi decoding of disguised words, with the short ones decoded last kept."""

    def __init__(self, spelling: Spelling):
        self.next, self.words = spelling.letters.tolist(), spelling.words
        self.beginnings = {w[:k] for w in self.words for k in range(len(w) + 1)}
        self.known: dict[str, str] = {}

    def decode(self, word: str) -> str:
        """The likeliest plain text behind ``word``.

        A path's state is its last two letters and, among spaced-out letters,
        the word so far if a frequent one begins like it.  A path has its cost
        by letters, its cost without the letters of the word so far, and what it
        made, as a chain of letters.
        """
        spaced = " " in word
        paths = {(0, 0, "" if spaced else None): (UNKNOWN if spaced else 0.0, 0.0, None)}
        low, done = word.lower(), []
        drawn = {k for m in DRAWN_OUT.finditer(low) for k in range(m.start() + 1, m.end())}
        for at, c in enumerate(low):
            letters = [(c, 0.0)] if "a" <= c <= "z" else [(x, DISGUISE) for x in LOOKALIKES.get(c, "")]
            then: dict = {}
            for (a, b, begun), (cost, base, made) in paths.items():
                for x, extra in letters:
                    code = ord(x) - 96
                    longer = begun + x if begun is not None and begun + x in self.beginnings else None
                    self._keep(then, (b, code, longer), cost + extra + self.next[a][b][code], base + extra, (made, x))
                if c == " " and not b:
                    self._keep(then, (a, b, begun), cost, base, made)
                    continue
                if c == " ":
                    ended = self._end(a, b, begun, cost, base) + SEPARATE
                    self._keep(then, (b, 0, ""), ended + UNKNOWN, ended, (made, " "))
                extra = REPEAT if at in drawn else DROP if c in LOOKALIKES else SEPARATE if not letters else None
                if extra is not None:
                    self._keep(then, (a, b, begun), cost + extra, base + extra, made)
            paths = then
            if len(paths) == 1:
                [(state, (cost, base, made))] = paths.items()
                done += self._unchain(made)
                paths = {state: (cost, base, None)}
        made = max(((self._end(*state, cost, base), k, made) for k, (state, (cost, base, made)) in enumerate(paths.items())), key=lambda x: x[:2])[2]
        return "".join(done + self._unchain(made)) or word

    def _end(self, a: int, b: int, begun: str | None, cost: float, base: float) -> float:
        """A path's cost if its word ends here."""
        if begun is not None and not b:
            return base
        return max(cost + self.next[a][b][0], base + self.words[begun] if begun in self.words else -math.inf)

    @staticmethod
    def _unchain(made: tuple | None) -> list[str]:
        out = []
        while made:
            made, x = made
            out.append(x)
        return out[::-1]

    @staticmethod
    def _keep(paths: dict, state: tuple, cost: float, base: float, made: tuple | None) -> None:
        if state not in paths or paths[state][0] < cost:
            paths[state] = (cost, base, made)

    def restore(self, word: str) -> str:
        """A suspicious stretch of text in plain letters; marks at its end stay."""
        if word in self.known:
            return self.known[word]
        body = word.rstrip(MARKS)
        parts = PARTS.findall(body) if "@" not in body or "." not in body else [body]
        made = "".join(self.decode(p) if len(p) > 1 else p for p in parts) + word[len(body) :]
        if len(word) <= REMEMBERED:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = made
        return made


def suspicious(data: np.ndarray) -> np.ndarray:
    """Positions of bytes that may belong to a disguised word."""
    padded = np.concatenate([[32] * 4, data, [32] * 8]).astype(np.uint8)
    at = lambda k: padded[4 + k : 4 + k + len(data)]
    letter, mark = LETTER > 0, np.isin(np.arange(256), list(MARKS.encode()))
    inside = mark[at(0)] & (letter[at(-1)] | SPACE[at(-1)]) & (letter[at(1)] | mark[at(1)] & letter[at(2)])
    drawn = letter[at(0)] & (at(0) == at(1)) & (at(0) == at(2))
    alone = lambda k: letter[at(k)] & ~letter[at(k + 1)] & ~letter[at(k - 1)]
    first = alone(0) & alone(2) & alone(4) & alone(6)
    spaced = first.copy()
    for k in (2, 4, 6):
        spaced[k:] |= first[:-k]
    return np.flatnonzero(inside | drawn | spaced)


def restore_texts(texts: Texts, restorer: Restorer) -> Texts:
    """The texts with disguised words restored; single letters in a row are read together."""
    data, bounds = texts
    words = find_words(texts)
    hit = np.unique(np.searchsorted(words.starts, suspicious(data), "right") - 1)
    hit = hit[hit >= 0]
    if not len(hit):
        return texts
    text = np.searchsorted(words.first, hit, "right")
    single = words.ends[hit] - words.starts[hit] == 1
    opens = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(text) > 0) | ~single[1:] | ~single[:-1]])
    starts, ends = words.starts[hit[opens]], words.ends[hit[np.concatenate([opens[1:], [True]])]]
    raw, pieces, done = data.tobytes(), [], 0
    grown = np.zeros(len(bounds), np.int64)
    for start, end, k in zip(starts.tolist(), ends.tolist(), text[opens].tolist()):
        # Latin-1 keeps one character a byte, and only ASCII is looked at.
        made = restorer.restore(raw[start:end].decode("latin-1")).encode("latin-1")
        pieces += [raw[done:start], made]
        grown[k] += len(made) - (end - start)
        done = end
    return Texts(np.frombuffer(b"".join([*pieces, raw[done:]]), np.uint8), bounds + grown.cumsum())


def word_buckets(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of each word and of its first bytes, with the marks around words left out."""
    plain = without_marks(texts)
    words = find_words(plain)
    sums = prefix_hashes(plain.data, LOWER_KEYS)
    size = words.ends - words.starts
    spans = [words.ends, *(words.starts + np.minimum(size, k) for k in BEGINNINGS)]
    return [(span_hashes(sums, words.starts, end) >> np.uint64(44)).astype(np.int64) for end in spans], words.first


def telling_words(texts: list[np.ndarray], labels: np.ndarray, most: int = TELLING) -> np.ndarray:
    """Features that mark texts of label 1: those whose log odds stand out most from chance."""
    values, at = np.unique(np.concatenate(texts), return_inverse=True)
    one = np.repeat(labels, list(map(len, texts))) == 1
    seen = np.stack([np.bincount(at[one == k], minlength=len(values)) for k in (False, True)]) + 0.5
    size = np.array([[(labels == 0).sum()], [(labels == 1).sum()]]) + 1
    odds = np.log(seen[1] / size[1]) - np.log(seen[0] / size[0])
    strength = odds / np.sqrt((1 / seen).sum(0))
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(values[best[strength[best] > 1]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, letters: Spelling, label: str = "toxic", key: str = "doc_id", text: str = "text", per_label: int = 1000) -> tuple[np.ndarray, float]:
    """Calibrated weights by bucket and an intercept, learned from at most ``per_label`` restored documents of each label (0 or 1)."""
    made: list = []

    def compute(texts: Texts) -> Iterator[np.ndarray]:
        if not made:
            made.append(Restorer(letters))
        buckets, first = word_buckets(restore_texts(texts, made[0]))
        for a, b in zip(first[:-1], first[1:]):
            found, count = np.unique(np.concatenate([x[a:b] for x in buckets]), return_counts=True)
            yield np.concatenate([found, count / max(b - a, 1)])

    rows, found, weights = feature_rows(docs, key, text, sample_labels(labels, key, label, per_label), compute)
    table, found = np.zeros(BUCKETS, np.float32), np.array(found, int)
    if np.bincount(found, minlength=2).min() < 4:
        return table, base_rate(found, weights) if len(found) else 0.0
    halves = [np.split(r, 2) for r in rows]

    def learn(some: np.ndarray):
        chosen = telling_words([halves[k][0] for k in np.flatnonzero(some)], found[some])

        def matrix(which: np.ndarray) -> np.ndarray:
            out = np.zeros((which.sum(), len(chosen) + 1), np.float32)
            for row, k in enumerate(np.flatnonzero(which)):
                at = np.searchsorted(chosen, halves[k][0])
                at[(at < len(chosen)) & (np.append(chosen, -1)[at] != halves[k][0])] = len(chosen)
                out[row, at] = halves[k][1]
            return out[:, :-1] * 30

        w, b = fit_weights(matrix(some), found[some], 1e-3)
        score = lambda others: matrix(others) @ w + b
        score.parts = chosen.astype(int), w * 30, b
        return score

    slope, intercept = held_out_scale(found, weights, learn)
    chosen, w, b = learn(np.ones(len(found), bool)).parts
    table[chosen] = slope * w
    return table, slope * b + intercept


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], letters: Spelling, text: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add score (probability of label 1) and predicted (1 from ``toxic_from``) to the rows of ``docs``, in place of the text.

    Null, empty and wordless texts score as a text that says nothing either way.
    A column of ``docs`` named like a new one is replaced.
    """
    (table, intercept), made = model, []

    def compute(texts: Texts) -> list:
        if not made:
            made.append(Restorer(letters))
        buckets, first = word_buckets(restore_texts(texts, made[0]))
        total = sum(table[b] for b in buckets).astype(float)
        score = sigmoid(per_text(total, first) / np.maximum(np.diff(first), 1) + intercept)
        return [score, (score >= toxic_from).astype(np.int32)]

    return map_texts(docs, text, compute, COLUMNS)
