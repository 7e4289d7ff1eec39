"""Documents packed into as few training sequences of fixed length as possible.

Which sequences to form depends only on how many pieces there are of each
length.  That is a linear program: choose how often to use each configuration,
a set of lengths that fits into one sequence, so that all pieces are covered by
the fewest sequences.  There are far too many configurations to list, so every
length has a price, and the best configuration is found by dynamic programming
over the room that is left, as in a knapsack.  What a round packs makes its
lengths cheaper by a factor, in proportion to the share of them it used, so
later rounds turn to what is still waiting and all lengths run out together.
Amounts are rounded down to whole sequences; the few pieces left over go into
the fullest sequence that has room for them.

The histogram has at most one entry for each length, so solving takes the same
time for any number of documents.  Pieces then find their place by their rank
among those of their length, which is counted in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .bpe import default_tokenizer
from .token_blocks import BlockEncoder, text_slices

CAPACITY = 2048
END_OF_TEXT = 0
# A round may use this share of a length's pieces; a length that was used up is STEP_PRICE times as dear.
ROUND_SHARE = 0.15
STEP_PRICE = 0.5
# Configurations worth less than this share of the best one wait for another round.
NEARLY_BEST = 0.98
# The last pieces of all, this share of them, are placed one by one.
LEFT_OVER = 0.01

Configuration = tuple[tuple[int, int], ...]


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``, the most that lengths in it can be worth, and the last of them (or -1)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = fits[room]
        worth[room] = worth[room - 1]
        if n:
            total = worth[room - lengths[:n]] + prices[:n]
            k = int(total.argmax())
            if total[k] > worth[room]:
                worth[room], last[room] = total[k], k
    return worth, last


def _filling(start: int, lengths: np.ndarray, last: np.ndarray, capacity: int) -> Counter:
    """The configuration that holds length ``start`` and the best filling of the rest, by index of length."""
    found, room = Counter([start]), capacity - int(lengths[start])
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            found[int(last[room])] += 1
            room -= int(lengths[last[room]])
    return found


def _fullest_first(waiting: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Sequences for the pieces left over: each piece, longest first, goes where the least room remains."""
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    for length in sorted(waiting, reverse=True):
        for _ in range(waiting[length]):
            at = bisect_left(rooms, (length, -1))
            if at < len(rooms):
                room, k = rooms.pop(at)
            else:
                room, k = capacity, len(held)
                held.append([])
            held[k].append(length)
            insort(rooms, (room - length, k))
    return list(Counter(tuple(sorted(Counter(x).items())) for x in held).items())


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Configuration, int]]:
    """Configurations (length and how many of it, for each) with the number of sequences of each.

    They hold exactly the pieces that ``histogram`` counts by length.
    """
    plan: Counter = Counter()
    waiting = {length: n for length, n in histogram.items() if n > 0}
    if capacity in waiting:
        plan[((capacity, 1),)] = waiting.pop(capacity)
    lengths = np.array(sorted(waiting), np.int64)
    left = np.array([waiting[x] for x in lengths.tolist()], np.int64)
    demand, price = left.copy(), lengths / capacity
    while left.sum() > LEFT_OVER * demand.sum():
        open_ = np.flatnonzero(left > 0)
        worth, last = best_fillings(lengths[open_], price[open_], capacity)
        value = price[open_] + worth[capacity - lengths[open_]]
        allowed = np.minimum(left, np.ceil(demand * ROUND_SHARE).astype(np.int64))
        used = np.zeros(len(left), np.int64)
        # Short pieces fit anywhere, so configurations start from the longer ones.
        longer = np.flatnonzero(2 * lengths[open_] >= lengths[open_[-1]])[::-1]
        for k in longer[value[longer] >= NEARLY_BEST * value[longer].max()].tolist():
            if allowed[open_[k]] == used[open_[k]]:
                continue
            found = [(int(open_[i]), n) for i, n in _filling(k, lengths[open_], last, capacity).items()]
            times = min(int(allowed[i] - used[i]) // n for i, n in found)
            if times:
                plan[tuple(sorted((int(lengths[i]), n) for i, n in found))] += times
                for i, n in found:
                    used[i] += n * times
        if not used.any():
            break
        left -= used
        price = price * STEP_PRICE ** (used / demand)
    for configuration, times in _fullest_first(dict(zip(lengths.tolist(), left.tolist())), capacity):
        plan[configuration] += times
    return sorted(plan.items())


def cut_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, keep_ids: bool = True, text: str = "text") -> DataFrame:
    """Each document's pieces of at most ``capacity`` ids, in place of its text.

    A document is the ids of its text, in which strings of special tokens
    count as such, and one ``END_OF_TEXT``.  Longer ones are cut; the first
    piece takes what is left after whole sequences.  Columns added: piece (from
    0), start (ids of the document before it), length, ids_crc32 (checksum of
    the ids as little-endian 32-bit integers), ids (those bytes, unless
    ``keep_ids`` is false), and task and place, which together with the length
    tell pieces of equal length apart.  Columns of ``docs`` with these names
    are replaced.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    new = [T.StructField("piece", T.IntegerType()), *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32")),
           *([T.StructField("ids", T.BinaryType())] if keep_ids else []), T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType())]
    taken = {f.name for f in new}
    keep = [f for f in docs.schema.fields if f.name not in taken and f.name != text]
    schema = T.StructType([*keep, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, task = BlockEncoder(definition.value), to_arrow_schema(schema), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            table = batch.select([f.name for f in keep])
            for row, texts in text_slices(batch.column(text).to_pylist()):
                ids, first = encoder.encode(texts)
                size = np.diff(first) + 1
                pieces = -(-size // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = size - (pieces - 1) * capacity
                length = np.where(piece == 0, head[owner], capacity)
                start = np.where(piece == 0, 0, head[owner] + (piece - 1) * capacity)
                data, begin = ids.astype("<u4").tobytes(), (first[owner] + start) * 4
                final = np.where(piece == pieces[owner] - 1, 1, 0)
                end_id = END_OF_TEXT.to_bytes(4, "little")
                held = [data[a:b] + end_id * e for a, b, e in zip(begin.tolist(), (begin + (length - final) * 4).tolist(), final.tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(length), np.int64)
                place[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                columns = [piece, start, length, [zlib.crc32(x) for x in held], *([held] if keep_ids else []), np.full(len(length), task), place]
                arrays = [pa.array(x, out.field(f.name).type) for x, f in zip(columns, new)]
                yield pa.RecordBatch.from_arrays([*table.take(pa.array(row + owner)).columns, *arrays], schema=out)

    return docs.select(*[f.name for f in keep], text).mapInArrow(run, schema)


def _seats(plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """For runs of pieces of one length, by rank: length, first rank, how many a sequence has, first sequence, offset in it."""
    rows, rank, sequence = [], Counter(), 0
    for configuration, times in plan:
        offset = 0
        for length, n in configuration:
            rows.append((length, rank[length], n, sequence, offset))
            rank[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of :func:`cut_texts` with sequence_id and offset instead of task and place.

    ``pieces`` must be stored, for it is read twice.  Sequences are filled from
    offset 0 without gaps.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    seats = spark.sparkContext.broadcast(_seats(plan))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("place", F.col("place") + F.col("before")).drop("before", "task")
    keep = [f for f in ranked.schema.fields if f.name not in ("place", "sequence_id", "offset")]
    schema = T.StructType([*keep, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, table = to_arrow_schema(schema), seats.value
        first = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "place"))
            at = np.zeros(len(length), np.int64)
            for x in np.unique(length).tolist():
                rows = np.flatnonzero(length == x)
                at[rows] = first[x] + np.searchsorted(table[first[x] : first[x + 1], 1], rank[rows], "right") - 1
            _, begin, each, sequence, offset = table[at].T
            copy, seat = np.divmod(rank - begin, each)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), pa.array(sequence + copy), pa.array(offset + seat * length)], schema=out)

    return ranked.select(*[f.name for f in keep], "place").mapInArrow(run, schema)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, keep_ids: bool = True, text: str = "text") -> DataFrame:
    """All documents' pieces with their sequence and their place in it.

    Null and empty texts are a single ``END_OF_TEXT``.  Repeated rows are
    packed as often as they occur.  An empty table gives no pieces.  See
    :func:`cut_texts` for the columns; other columns stay.
    """
    return place_pieces(cut_texts(docs, tokenizer, capacity, keep_ids, text).checkpoint(), capacity)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length and ids, from pieces that kept theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select("sequence_id", "length", joined.alias("ids"))
