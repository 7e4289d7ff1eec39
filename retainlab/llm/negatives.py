"""Hard negatives for contrastive training: rows that score near a positive but have another label.

Scores are exact inner products of integer vectors, yet only few pairs need
one.  Every vector is rotated at random and stored as the signs of its
components, one bit each, with its norm and its alignment: the cosine between
the vector and the code vector of its signs.  Counting bits where an anchor's
bit planes and a code agree gives the anchor's product with the code vector.
With the alignment this is an estimate of the score, and by Cauchy and Schwarz
the rest can't exceed the product of what both vectors have outside the code
vector's direction.  So each pair has an interval that surely holds its score.
Pairs whose interval lies outside what is still wanted are left out; only the
others are scored.

Anchors are compared with all rows block by block: a block of bounded size is
sent to the tasks, and each task keeps the best few rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ANCHOR_BLOCK = 20_000
PLANES = 7
POSITIVES = 5
NEGATIVES = 3
# Negatives score between these shares of the positive's score, in per cent.
LEAST, MOST = 50, 95
# Anchors and rows are compared in pieces whose table of pairs has about so many cells.
CELLS = 1 << 20


def scaled(vector: str, scale: int = 256) -> Column:
    """Components as whole numbers: scaled, then rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def random_rotation(size: int, seed: int = 7) -> np.ndarray:
    """An orthogonal matrix drawn at random; the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Codes(NamedTuple):
    """Signs of rotated vectors in 64-bit words, with norm and alignment."""

    bits: np.ndarray
    norm: np.ndarray
    aligned: np.ndarray


def encode_vectors(vectors: np.ndarray, rotation: np.ndarray) -> Codes:
    turned = vectors.astype(np.float64) @ rotation
    size = turned.shape[1]
    norm = np.sqrt((turned * turned).sum(1))
    aligned = np.abs(turned).sum(1) / np.sqrt(size) / np.where(norm > 0, norm, 1)
    padded = np.zeros((len(turned), -(-size // 64) * 64), bool)
    padded[:, :size] = turned > 0
    return Codes(np.packbits(padded, axis=1).view(np.uint64), norm, np.minimum(aligned, 1.0))


class AnchorPlanes:
    """Rotated anchors as bit planes of rounded components, with what rounding can hide."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray):
        turned = vectors.astype(np.float64) @ rotation
        self.size = turned.shape[1]
        self.norm = np.sqrt((turned * turned).sum(1))
        low = turned.min(1, initial=0)
        self.step = (turned.max(1, initial=0) - low) / (2**PLANES - 1)
        levels = np.rint((turned - low[:, None]) / np.where(self.step > 0, self.step, 1)[:, None]).astype(np.uint8)
        padded = np.zeros((len(turned), PLANES, -(-self.size // 64) * 64), bool)
        for plane in range(PLANES):
            padded[:, plane, : self.size] = levels >> plane & 1
        self.planes = np.packbits(padded, axis=2).view(np.uint64)
        self.low, self.total = low, self.size * low + self.step * levels.sum(1)

    def intervals(self, codes: Codes, at: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of some anchors with each coded vector."""
        agree = np.zeros((at.stop - at.start, len(codes.bits)), np.float32)
        for plane in range(PLANES):
            for word in range(codes.bits.shape[1]):
                agree += np.bitwise_count(self.planes[at, plane, word][:, None] & codes.bits[None, :, word]) * np.float32(1 << plane)
        ones = np.bitwise_count(codes.bits).sum(1)
        norm, step = self.norm[at, None], self.step[at, None]
        # The product with the code vector: twice what stands at its positive signs, less all.
        along = (2 * (step * agree + self.low[at, None] * ones) - self.total[at, None]) / np.sqrt(self.size)
        hidden = step / 2 * np.sqrt(self.size) + 1e-5 * norm
        least = np.maximum(np.abs(along) - hidden, 0)
        beside = np.sqrt(np.maximum(norm**2 - least**2, 0)) * np.sqrt(np.maximum(1 - codes.aligned**2, 0)) + hidden * codes.aligned
        centre, width = along * (codes.norm * codes.aligned), (beside + 1e-5 * norm) * codes.norm + 1
        return centre - width, centre + width


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    planes: AnchorPlanes


def best_rows(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` highest of their owner; ties go to the smaller id, and an id counts once."""
    order = np.lexsort((ids, -score, owner))
    same = np.zeros(len(order), bool)
    by_id = np.lexsort((-score, ids, owner))
    same[by_id[1:]] = (owner[by_id[1:]] == owner[by_id[:-1]]) & (ids[by_id[1:]] == ids[by_id[:-1]])
    order = order[~same[order]]
    ranked = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]


Search = Callable[[Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Codes]]], Iterator[tuple[np.ndarray, ...]]]


def exact_scores(anchors: Anchors, vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), np.int64)
    for at in range(0, len(a), 1 << 16):
        part = slice(at, at + (1 << 16))
        out[part] = np.einsum("ij,ij->i", anchors.vectors[a[part]], vectors[b[part]])
    return out


def find_positives(anchors: Anchors, most: int) -> Search:
    """Each anchor's highest other rows of the same label: anchor, row's id, score."""

    def search(blocks):
        held = [np.zeros(0, np.int64)] * 3
        need = np.full(len(anchors.ids), -np.inf)
        for ids, labels, vectors, codes in blocks:
            for label in np.unique(labels):
                mine, rows = np.flatnonzero(anchors.labels == label), np.flatnonzero(labels == label)
                if not len(mine):
                    continue
                some = AnchorPlanes.__new__(AnchorPlanes)
                some.__dict__ = {k: v[mine] if isinstance(v, np.ndarray) else v for k, v in anchors.planes.__dict__.items()}
                part = Codes(*(x[rows] for x in codes))
                step = max(1, CELLS // len(rows))
                for at in range(0, len(mine), step):
                    now = slice(at, min(at + step, len(mine)))
                    _, upper = some.intervals(part, now)
                    a, b = np.nonzero((upper >= need[mine[now], None]) & (anchors.ids[mine[now], None] != ids[rows][None, :]))
                    a, b = mine[now][a], rows[b]
                    held = [np.concatenate(x) for x in zip(held, (a, ids[b], exact_scores(anchors, vectors, a, b)))]
                    keep = best_rows(held[0], held[2], held[1], most)
                    held = [x[keep] for x in held]
                    full = np.flatnonzero(np.bincount(held[0], minlength=len(need)) == most)
                    last = np.searchsorted(held[0], full, "right") - 1
                    need[full] = held[2][last]
        yield (anchors.ids[held[0]], held[1], held[2])

    return search


def find_negatives(anchors: Anchors, wanted: np.ndarray, most: int) -> Search:
    """For each wanted range (anchor, low, high), its highest rows of other labels: range, row's id, score."""
    owner, low, high = wanted

    def search(blocks):
        held = [np.zeros(0, np.int64)] * 3
        need = low.astype(np.float64)
        for ids, labels, vectors, codes in blocks:
            step = max(1, CELLS // len(ids))
            for at in range(0, len(anchors.ids), step):
                now = slice(at, min(at + step, len(anchors.ids)))
                first, last = np.searchsorted(owner, [now.start, now.stop])
                if first == last:
                    continue
                least, most_wanted = np.full(now.stop - now.start, np.inf), np.full(now.stop - now.start, -np.inf)
                np.minimum.at(least, owner[first:last] - now.start, need[first:last])
                np.maximum.at(most_wanted, owner[first:last] - now.start, high[first:last])
                lower, upper = anchors.planes.intervals(codes, now)
                a, b = np.nonzero((upper >= least[:, None]) & (lower <= most_wanted[:, None]) & (anchors.labels[now, None] != labels[None, :]))
                a += now.start
                score = exact_scores(anchors, vectors, a, b)
                # Each scored pair is a candidate for every range of its anchor.
                begin, count = np.searchsorted(owner, a), np.searchsorted(owner, a, "right") - np.searchsorted(owner, a)
                pair = np.repeat(np.arange(len(a)), count)
                range_ = begin[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                inside = (score[pair] >= need[range_]) & (score[pair] <= high[range_])
                pair, range_ = pair[inside], range_[inside]
                held = [np.concatenate(x) for x in zip(held, (range_, ids[b[pair]], score[pair]))]
                keep = best_rows(held[0], held[2], held[1], most)
                held = [x[keep] for x in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(need)) == most)
                need[full] = held[2][np.searchsorted(held[0], full, "right") - 1]
        yield tuple(held)

    return search


def index_vectors(rows: DataFrame, key: str, vector: str, label: str, size: int) -> DataFrame:
    """Rows with id, label, vector as bytes of 64-bit integers, and code: the words of signs, norm and alignment."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.LongType()), *(T.StructField(x, T.BinaryType()) for x in ("vector", "bits")),
                           *(T.StructField(x, T.DoubleType()) for x in ("norm", "aligned"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, out = random_rotation(size), to_arrow_schema(schema)
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(2).flatten().to_numpy().reshape(-1, size)
                codes = encode_vectors(vectors, rotation)
                as_bytes = lambda x: pa.array([r.tobytes() for r in np.ascontiguousarray(x)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), as_bytes(vectors), as_bytes(codes.bits), pa.array(codes.norm), pa.array(codes.aligned)], schema=out)

    return rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Codes]]:
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            data = [np.frombuffer(b"".join(batch.column(x).to_pylist()), kind).reshape(batch.num_rows, -1) for x, kind in (("vector", np.int64), ("bits", np.uint64))]
            ids, labels, norm, aligned = (batch.column(x).to_numpy() for x in ("id", "label", "norm", "aligned"))
            yield ids, labels, data[0], Codes(data[1], norm, aligned)


def _search_all(index: DataFrame, make: Callable[[], Search], names: tuple[str, ...]) -> DataFrame:
    """Run a search in every task over its part of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in make()(_blocks(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=list(names))

    return index.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _first(rows: DataFrame, owner: str, most: int) -> DataFrame:
    """The highest ``most`` rows of each owner from those the tasks kept, with their rank."""
    order = Window.partitionBy(owner).orderBy(F.desc("score"), "id")
    return rows.groupBy(owner, "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vector`` holds whole numbers.  An anchor's positives are the highest
    scoring other rows of its label.  Negatives are the highest scoring rows
    of other labels between ``least`` and ``most`` per cent of the positive's
    score.  Ties go to the smaller key.  Columns: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score.

    Rows with a null key, label, vector or component take no part, nor do
    vectors of another length than the commonest.  A key that occurs more than
    once counts once, with its highest score; as an anchor, with the vector
    that sorts first.  Other columns are ignored.  An empty table gives no
    rows.  Scores must fit into 64 bits.
    """
    spark = rows.sparkSession
    whole = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
    sizes = sorted((-r["count"], r["size"]) for r in whole.groupBy(F.size(vector).alias("size")).count().collect())
    size = sizes[0][1] if sizes else 1
    whole = whole.where(F.size(vector) == size)
    index = index_vectors(whole, key, vector, label, size).checkpoint()
    chosen = whole.where(is_anchor).select(F.col(key).cast("long").alias("id")).distinct()
    blocks = -(-chosen.count() // ANCHOR_BLOCK)
    one_each = index.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("x")).select("id", "x.label", "x.vector").checkpoint()
    found = None
    for block in range(blocks):
        part = one_each.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toPandas()
        if not len(part):
            continue
        data = spark.sparkContext.broadcast((part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), np.frombuffer(b"".join(part["vector"]), np.int64).reshape(-1, size)))

        def anchors(data=data) -> Anchors:
            return Anchors(*data.value, AnchorPlanes(data.value[2], random_rotation(size)))

        near = _search_all(index, lambda anchors=anchors: find_positives(anchors(), positives), ("anchor", "id", "score"))
        pairs = _first(near, "anchor", positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).orderBy("anchor", "positive_id").toPandas()
        scores = pairs["positive_score"].to_numpy(np.int64)
        wanted = spark.sparkContext.broadcast(np.stack([np.searchsorted(data.value[0], pairs["anchor"]), -(-least * scores // 100), most * scores // 100]).astype(np.int64))
        far = _search_all(index, lambda anchors=anchors, wanted=wanted: find_negatives(anchors(), wanted.value, negatives), ("pair", "id", "score"))
        named = spark.createDataFrame(pairs.assign(pair=np.arange(len(pairs))), "anchor long, positive_id long, positive_score long, pair long")
        rows_found = _first(far, "pair", negatives).join(named, "pair").select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).checkpoint()
        found = rows_found if found is None else found.unionByName(rows_found)
    return found if found is not None else spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
