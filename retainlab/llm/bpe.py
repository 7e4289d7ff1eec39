"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into words, each word's bytes become a doubly linked list of
symbols, and a priority queue of merge ranks joins neighbours, lowest rank
first and leftmost among equals.  A queue entry whose symbols have changed
since it was pushed is stale and skipped, so a word of n bytes takes
O(n log n).  Decoding concatenates the byte strings of the vocabulary.

The vocabulary has a fixed size; it is read once on the driver and sent to the
tasks.  Null texts count as empty and give no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# The published split pattern of byte-level BPE vocabularies of this family.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _WordIds(dict):
    """Ids of the words met lately, packed as 32-bit integers.

    When it is full it becomes the older half, from which words that are
    still in use come back; the rest goes at the next turn.
    """

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or array("I", self.encode(word.encode())).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in word)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = {i: word for word, i in vocab.items()}
        self.strings |= {i: text.encode() for text, i in self.added.items()}
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.words = regex.compile(WORD)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.known = _WordIds(self.encode_word)

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: merge the lowest-ranked neighbours until none can merge."""
        symbols = [self.byte_ids[b] for b in word]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = self.merges
        queue = [(*merges[pair], k, *pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, joined, at, left, right = heappop(queue)
            follower = after[at]
            if symbols[at] != left or follower >= n or symbols[follower] != right:
                continue
            symbols[at], symbols[follower] = joined, -1
            after[at] = beyond = after[follower]
            if beyond < n:
                before[beyond] = at
                if found := merges.get((joined, symbols[beyond])):
                    heappush(queue, (*found, at, joined, symbols[beyond]))
            if (ahead := before[at]) >= 0 and (found := merges.get((symbols[ahead], joined))):
                heappush(queue, (*found, ahead, symbols[ahead], joined))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers; strings of added tokens become their ids."""
        ids = []
        for part in self.specials.split(text) if any(map(text.__contains__, self.added)) else [text]:
            if part in self.added:
                ids.append(array("I", [self.added[part]]).tobytes())
            else:
                ids.extend(map(self.known.__getitem__, self.words.findall(part)))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, added tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", errors="replace")


_codecs: dict[str, BytePairCodec] = {}


def codec(definition: str) -> BytePairCodec:
    """The codec of a definition, built once in each Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 ids: str = "token_ids", decoded: str | None = "decoded_text") -> DataFrame:
    """Every row with its text's ids and, unless ``decoded`` is None, the text decoded from them.

    The ids are packed as little-endian unsigned 32-bit integers, as training
    shards hold them.  ``tokenizer`` is the path of a vocabulary file on the driver.  All columns
    stay; a column already named like a new one is replaced.  Null and empty
    texts have no ids and decode to the empty text.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    keep = [f for f in docs.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*keep, T.StructField(ids, T.BinaryType()), *([T.StructField(decoded, T.StringType())] if decoded else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, out = codec(definition.value), to_arrow_schema(schema)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                encoded = [bpe.encode(t or "") for t in part.column(text).to_pylist()]
                texts = [pa.array(map(bpe.decode, encoded), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(encoded, out.field(ids).type), *texts], schema=out)

    return docs.select(*[f.name for f in keep]).mapInArrow(run, schema)
