"""Text columns as NumPy arrays of bytes, in pieces of bounded size.

Arrow hands a task its texts as one UTF-8 buffer with offsets.  The operators
of this package find words, hash them and combine the hashes on that buffer
directly, about a megabyte at a time, so neither the number of words nor the
size of a batch decides how much memory a task needs; one text is never split,
so the longest text does.

A word is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Some texts: their bytes, and where each begins (one more entry than texts)."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte positions of words, and the index of each text's first word (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no two values meet)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
MARK_FREE = np.arange(256, dtype=np.uint8)
MARK_FREE[[k for k in range(128) if not chr(k).isalnum()]] = 32
BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_KEYS = BYTE_KEYS.copy()
LOWER_KEYS[65:91] = BYTE_KEYS[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, kept for the next call."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows of a text column, as many as ``limit`` bytes hold and one at least."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, n, row + 65536)
        yield row, end, Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def find_words(texts: Texts) -> Words:
    data, bounds = texts
    letter = ~SPACE[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    edge = bounds[:-1][bounds[:-1] < len(data)]
    begins[edge] = letter[edge]
    edge = bounds[1:][bounds[1:] > 0] - 1
    ends[edge] = letter[edge]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def without_marks(texts: Texts) -> Texts:
    """The texts with a space for every ASCII character that is no letter or digit."""
    return Texts(MARK_FREE[texts.data], texts.bounds)


def code_points(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def prefix_hashes(data: np.ndarray, keys: np.ndarray = BYTE_KEYS) -> np.ndarray:
    """Running sums from which :func:`span_hashes` reads the hash of any span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(keys[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def hash_words(texts: Texts, words: Words, lower: bool = True) -> np.ndarray:
    """64-bit hashes of words, by default with A-Z read as a-z."""
    return span_hashes(prefix_hashes(texts.data, LOWER_KEYS if lower else BYTE_KEYS), words.starts, words.ends)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive values (across text ends too)."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + size])
    return out


def shingle_sets(hashes: np.ndarray, first: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's hashed word shingles, repeats included.

    A text of fewer than ``n`` words has its whole sequence as one shingle, and
    a text without words has none.
    """
    runs = window_hashes(hashes, n)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= n:
            yield runs[begin : end - n + 1]
        else:
            yield window_hashes(hashes[begin:end], end - begin) if end > begin else runs[:0]


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word or byte) over each text."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def map_texts(df: DataFrame, text: str, compute: Callable[[Texts], list], columns: T.StructType) -> DataFrame:
    """Add ``columns`` to the rows of ``df`` in place of its text and of columns with their names.

    ``compute`` gets some texts and returns one array for each new column.
    """
    keep = [f for f in df.schema.fields if f.name not in (text, *columns.names)]
    schema = T.StructType([*keep, *columns.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            table = batch.select([f.name for f in keep])
            for row, end, texts in text_blocks(batch.column(text)):
                new = [pa.array(x, type=t.type) for x, t in zip(compute(texts), list(out)[len(keep) :])]
                yield pa.RecordBatch.from_arrays([*table.slice(row, end - row).columns, *new], schema=out)

    return df.select(*[f.name for f in keep], text).mapInArrow(run, schema)
