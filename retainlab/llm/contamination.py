"""Benchmark passages in documents, whole or slightly edited.

A passage is compared with windows of its own length.  The CGK embedding reads
a window with a pointer that advances or stays by a random bit of the word it
is at; windows a small edit distance apart soon walk in step, so most steps
read the same word in both.  A few sampled steps, hashed, are a bit-sampling
key: close windows share it with a fair chance, and it is drawn as often as the
wanted recall takes.  Walks that many edits have put out of step rarely meet
again, so a long passage is embedded in pieces, each compared with windows of
the piece's length.  Where a window shares a key with a passage, the place is
verified by its exact edit distance in words.

Windows that hold too few word triples of any passage to be within the allowed
distance (each edit spoils three triples at most) are never embedded.

Words are compared without case and ASCII marks.  Passages are read in blocks
of fixed size, so what a task holds does not grow with their number.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .blocks import Texts, code_points, find_words, hash_words, mix, text_blocks, window_hashes, without_marks

EDITS = 0.2
RECALL = 0.95
SAMPLED = 3
PIECE = 24
TRIPLE_CELLS = 20
ITEMS_PER_BLOCK = 5_000


class Passages(NamedTuple):
    """A block of passages: ids, hashed words, keys by length, and for each cell of word triples a bit for each length that has one there."""

    ids: list
    words: list
    triples: np.ndarray
    keys: dict


def embed(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int, repeats: int) -> np.ndarray:
    """Keys of sampled CGK steps, one row a repetition, for the windows of at most ``size`` words from ``starts`` to ``stops``."""
    rng = np.random.default_rng(size)
    steps = rng.integers(0, 1 << 63, (size, repeats, 1), dtype=np.uint64)
    sampled = rng.random((repeats, size)).argsort(1)[:, :SAMPLED]
    at = np.repeat(starts[None], repeats, 0)
    stop, padded = np.minimum(starts + size, stops), np.append(words, np.uint64(0))
    key = np.repeat(np.arange(repeats, dtype=np.uint64)[:, None], len(starts), 1)
    for k in range(int(sampled.max()) + 1):
        here = padded[np.where(at < stop, at, len(words))]
        rows = np.flatnonzero((sampled == k).any(1))
        if len(rows):
            key[rows] = mix(key[rows] + here[rows])
        at += (mix(here ^ steps[k]) & np.uint64(1)).astype(np.int64)
    return mix(key + np.arange(repeats, dtype=np.uint64)[:, None])


@lru_cache
def repetitions(size: int, share: float, recall: float = RECALL, trials: int = 400) -> int:
    """How many keys windows of ``size`` words need, so that ``recall`` of those with as many edits as allowed share one.

    Counted on random windows whose words are replaced, added or left out.
    """
    edits, rng = allowed_edits(size, share), np.random.default_rng(size)
    if not edits:
        return 1
    plain = rng.integers(1, 1 << 63, (trials, 2 * size), dtype=np.uint64)
    order = np.arange(2 * size) + 0.0
    edited = []
    for kind in ("replaced", "added", "left out"):
        for row in plain:
            spots = rng.choice(size, edits, replace=False)
            new = rng.integers(1, 1 << 63, edits, dtype=np.uint64)
            if kind == "added":
                row = np.concatenate([row, new])[np.argsort(np.concatenate([order, spots - 0.5]))]
            elif kind == "left out":
                row = np.delete(row, spots)
            else:
                row = row.copy()
                row[spots] = new
            edited.append(row[:size])
    before, after = np.tile(plain[:, :size], (3, 1)).ravel(), np.concatenate(edited)
    starts, repeats = np.arange(3 * trials) * size, 32
    while True:
        shared = embed(before, starts, starts + size, size, repeats) == embed(after, starts, starts + size, size, repeats)
        reached = np.logical_or.accumulate(shared).reshape(repeats, 3, trials).mean(2).min(1) >= recall
        if reached.any():
            return int(reached.argmax()) + 1
        repeats *= 2


def allowed_edits(size: int, share: float = EDITS) -> int:
    return int(size * share)


def fewest_triples(size: int, share: float = EDITS) -> int:
    """Word triples that a stretch within the allowed distance has in common with a passage at least."""
    return max(1, size - 2 - 3 * allowed_edits(size, share))


def triple_cells(words: np.ndarray, length: int = 3) -> np.ndarray:
    return (window_hashes(words, length) >> np.uint64(64 - TRIPLE_CELLS)).astype(np.int64)


def likely_starts(hits: np.ndarray, stops: np.ndarray, size: int, share: float) -> np.ndarray:
    """Where a passage of ``size`` words, or a piece of it, may begin: in a stretch that holds enough of ``hits``, the places of triples."""
    need, reach = fewest_triples(size, share), size + allowed_edits(size, share)
    if len(hits) < need:
        return hits[:0]
    head, tail = hits[: len(hits) - need + 1], hits[need - 1 :]
    dense = (tail - head < reach) & (stops[head] == stops[tail])
    begins = np.zeros(len(stops) + 1, np.int64)
    np.add.at(begins, np.maximum(tail[dense] - reach + 1, 0), 1)
    inside = reach - PIECE if size > PIECE else 0
    np.add.at(begins, np.minimum(head[dense] + 1 + inside, len(stops)), -1)
    starts = np.flatnonzero(begins.cumsum()[:-1] > 0) if dense.any() else hits[:0]
    return starts


def index_passages(rows: list, share: float = EDITS) -> Passages:
    """Index (id, text) rows; passages without words are left out, and a repeated id keeps each of its texts."""
    data = [(text or "").encode() for _, text in rows]
    texts = without_marks(Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])))
    found = find_words(texts)
    hashes = hash_words(texts, found)
    split = [(rows[k][0], hashes[a:b]) for k, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])) if b > a]
    cells = np.zeros(1 << TRIPLE_CELLS, np.uint64)
    by_size: dict = {}
    for k, (_, words) in enumerate(split):
        cells[triple_cells(words, min(3, len(words)))] |= np.uint64(1 << len(words) % 64)
        by_size.setdefault(len(words), []).append(k)
    keys = {}
    for size, members in by_size.items():
        window = min(size, PIECE)
        pieces = np.unique([*range(0, size - window + 1, window), size - window])
        starts = (np.arange(len(members))[:, None] * size + pieces).ravel()
        repeats = repetitions(window, share)
        key = embed(np.concatenate([split[k][1] for k in members]), starts, starts + window, window, repeats).ravel()
        order = np.argsort(key)
        keys[size] = key[order], np.tile(np.repeat(members, len(pieces)), repeats)[order], np.tile(pieces, len(members) * repeats)[order], repeats
    return Passages([i for i, _ in split], [w for _, w in split], cells, keys)


def best_match(passage: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance of the passage to any stretch of ``words``, with the stretch's begin and end."""

    def ends(pattern: np.ndarray, text: np.ndarray, free: bool) -> np.ndarray:
        place = np.arange(len(text) + 1)
        row = np.zeros(len(text) + 1, int) if free else place.copy()
        for k, word in enumerate(pattern, 1):
            then = np.minimum(row + 1, np.append(k, row[:-1] + (text != word)))
            row = np.minimum.accumulate(then - place) + place
        return row

    row = ends(passage, words, True)
    end = int(row.argmin())
    back = ends(passage[::-1], words[:end][::-1], False)
    return int(row[end]), end - int(back.argmin()), end


def search(texts: Texts, passages: Passages, share: float = EDITS) -> list[tuple]:
    """Matches (text, passage, edits, first character, character after the last), the best one for each text and passage."""
    plain = without_marks(texts)
    found = find_words(plain)
    hashes, first = hash_words(plain, found), found.first
    n, out, sizes = len(hashes), [], sorted(passages.keys)
    if not n or not sizes:
        return out
    triples = np.zeros(n, np.uint64)
    for length in range(min(3, sizes[0]), 4):
        cells = triple_cells(hashes, length)
        triples[: len(cells)] |= passages.triples[cells]
    places_hit = np.flatnonzero(triples)
    triples, stops = triples[places_hit], np.repeat(first[1:], np.diff(first))
    pairs: dict = {}
    for size in sizes:
        starts = likely_starts(places_hit[(triples >> np.uint64(size % 64)) & np.uint64(1) == 1], stops, size, share)
        if len(starts):
            (keys, members, pieces, repeats), length = passages.keys[size], min(size, PIECE)
            window = embed(hashes, starts, stops[starts], length, repeats).ravel()
            low, high = np.searchsorted(keys, window), np.searchsorted(keys, window, "right")
            hit = np.flatnonzero(high > low)
            times = (high - low)[hit]
            entry = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
            start = np.repeat(starts[hit % len(starts)], times)
            text = np.searchsorted(first, start, "right") - 1
            for t, member, begin in np.unique(np.stack([text, members[entry], start - pieces[entry]]), axis=1).T.tolist():
                pairs.setdefault((t, member), []).append(begin)
    places = code_points(texts.data)
    for (text, member), starts in sorted(pairs.items()):
        words, starts, best = passages.words[member], np.array(starts), None
        edits = allowed_edits(len(words), share)
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > len(words)) + 1):
            low, high = max(int(first[text]), int(group[0]) - edits), min(int(first[text + 1]), int(group[-1]) + len(words) + 2 * edits)
            # Every word of the passage that the stretch lacks costs an edit.
            if (~np.isin(words, hashes[low:high])).sum() <= edits:
                distance, begin, end = best_match(words, hashes[low:high])
                if distance <= edits and begin < end and (best is None or distance < best[0]):
                    best = distance, low + begin, low + end
        if best:
            base = places[texts.bounds[text]]
            out.append((text, member, best[0], int(places[found.starts[best[1]]] - base), int(places[found.ends[best[2] - 1]] - base)))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", share: float = EDITS, block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Passages of ``benchmark`` in ``docs``: key, item, edits, start, end.

    One row for each document and passage within ``share`` of the passage's
    words in edits; start and end are in characters and enclose the best
    place.  Null and empty texts hold and match nothing; a repeated document
    row repeats its matches, a repeated passage counts once.
    """
    schema = T.StructType([docs.schema[key], benchmark.schema[item], T.StructField("edits", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-items.count() // block))
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    found = []
    for k in range(blocks):
        rows = sorted(((r["id"], r["text"]) for r in items.where(F.col("block") == k).select("id", "text").collect()), key=str)
        passages = docs.sparkSession.sparkContext.broadcast(index_passages(rows, share))

        def run(batches, passages=passages):
            out, known = to_arrow_schema(schema), passages.value
            for batch in batches:
                for row, _, texts in text_blocks(batch.column(1)):
                    matches = search(texts, known, share)
                    if matches:
                        at, member, edits, start, end = zip(*matches)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array([row + x for x in at])), pa.array([known.ids[m] for m in member], out.field(1).type),
                            pa.array(edits, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], schema=out)

        found.append(docs.select(key, text).mapInArrow(run, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
