"""How the tokens of two tokenizers correspond, document by document and over the corpus.

Two tokens of a text are linked if they share bytes of it.  A link is as good
as the number of documents that hold its pair of ids, so those counts have to
be known for all documents before any can be judged, and there are far more
pairs in documents than fit into memory.

They are counted outside memory.  A block of documents keeps, compressed, which
pairs each document has, and sorts its distinct pairs, with the number of its
documents that have them, into compressed runs, one for each part of the first
tokenizer's ids.  The runs of a part meet in one task, which merges them with
a heap.  Equal pairs arrive together, so a pair's count is complete when the
next one comes; pairs are ordered by the first id, so its highest count is
known when the next id comes.  Each run then goes back to its block with the
corpus's counts, and the block adds them up for its documents.

A pair enters a run once for each block, not for each document, so no part is
much larger than others, however common a token is.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .blocks import mix
from .bpe import default_tokenizer
from .token_blocks import BlockEncoder, WordIds, split_at_blanks, text_slices

BLOCK_PAIRS = 2_000_000
DOCUMENT = [T.StructField(x, T.LongType()) for x in ("n_a", "n_b", "n_groups", "n_links")]
SEPARATORS = (b",", b"|", b";")
BLANK = "▁"


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as a compressed run, bytes of equal weight together."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class TokenPairs:
    """Both tokenizers, and how their tokens lie over each other in a text."""

    def __init__(self, definition: str, model: bytes):
        self.first = BlockEncoder(definition, special=False)
        # Vocabulary files write each byte as one character.
        vocabulary = {i: word for word, i in self.first.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.first_size = np.array([len(vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)])
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        # The last size stands for a word that the model does not restore.
        self.second_size = np.array([*map(len, self.second_bytes), 0])
        self.second, self.blank = model, model.piece_to_id(BLANK)
        self.words = WordIds(self.encode_words)
        # No piece holds a blank after another character, so words are encoded on their own.
        self.split = split_at_blanks if not any(BLANK in p.lstrip(BLANK) for p in pieces) else lambda points, bounds: np.unique(bounds[bounds < len(points)])
        self.shift = int(len(self.second_size)).bit_length()
        digits = [str(i).encode() for i in range(max(len(self.first_size), len(self.second_size)))]
        self.written = [d + s for d in digits for s in SEPARATORS]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of texts that begin with a blank, which the model adds by itself."""
        for word, ids in zip(words, self.second.encode([w[1:] for w in words], num_threads=1)):
            ids = ids or [self.blank]
            yield ids if b"".join(map(self.second_bytes.__getitem__, ids)) == word.encode() else [len(self.second_bytes)]

    def digests(self, groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> list[str]:
        """Checksums of the groups of some texts, written as `a1,a2|b1;a3|b2`; ``ends`` has each text's last group."""
        place = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        following = np.append(place[1:], -1)
        codes = (np.concatenate(ids)[order] * 3 + np.where(place == following, 0, 1 + place % 2)).tolist()
        bounds = np.searchsorted(place, 2 * np.asarray(ends)).tolist()
        return [hashlib.sha256(b"".join(map(self.written.__getitem__, codes[a:b]))[:-1]).hexdigest() for a, b in zip([0, *bounds], bounds)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its four counts and the checksum of its groups; then, for each distinct pair of a text, text, pair and links."""
        counts, digests = np.zeros((4, len(texts)), np.int64), [""] * len(texts)
        read = [f" {t}" if t else "" for t in texts]
        size = np.array([len(t.encode()) for t in read])
        first, second = self.first.encode(read), self.words.gather(read, self.split)
        covered = lambda x, sizes: np.diff(np.concatenate([[0], np.cumsum(sizes[x.ids])])[x.first])
        whole = (size > 0) & (covered(first, self.first_size) == size) & (covered(second, self.second_size) == size)
        good, none = np.flatnonzero(whole), np.zeros(0, np.int64)
        if not len(good):
            return counts, digests, none, none, none
        a, b = (x.ids[np.repeat(whole, np.diff(x.first))].astype(np.int64) for x in (first, second))
        ends_a, ends_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        text_ends = np.cumsum(size[good])
        common = ends_a[ends_b[np.minimum(np.searchsorted(ends_b, ends_a), len(ends_b) - 1)] == ends_a]
        # Between two neighbouring ends of either kind lie exactly one token of each: a link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        per_text = lambda x: np.diff(np.searchsorted(x, text_ends, "right"), prepend=0)
        n_groups = per_text(common)
        counts[:, good] = per_text(ends_a), per_text(ends_b), n_groups, per_text(ends)
        written = self.digests((np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)), (a, b), np.cumsum(n_groups))
        for k, x in zip(good.tolist(), written):
            digests[k] = x
        pair = a[np.searchsorted(ends_a, ends)] << self.shift | b[np.searchsorted(ends_b, ends)]
        width = int(len(self.first_size)).bit_length() + self.shift
        keys = np.sort(np.searchsorted(text_ends, ends) << width | pair)
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, links = keys[begin], np.diff(np.append(begin, len(keys)))
        return counts, digests, good[keys >> width], keys & ((1 << width) - 1), links


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of sorted runs with the sum of their counts, merged by a heap."""
    pairs, totals = [], []
    for pair, n in heapq.merge(*(zip(memoryview(p), memoryview(n)) for p, n in runs)):
        if pairs and pairs[-1] == pair:
            totals[-1] += n
        else:
            pairs.append(pair)
            totals.append(n)
    return np.array(pairs, np.int64), np.array(totals, np.int64)


def _run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    steps = np.diff(pairs, prepend=0)
    return pack_numbers(np.concatenate([steps & 0xFFFFFFFF, steps >> 32, counts]))


def _read_run(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    low, high, counts = unpack_numbers(packed).reshape(3, -1)
    return np.cumsum(high << 32 | low), counts


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key with how its tokens correspond.

    ``tokenizer`` is the file of a byte-level BPE vocabulary (A), ``pieces`` of
    a piece model (B); both read the text with a space before it, and strings
    of special tokens as ordinary text.  Columns:

    - n_a, n_b: tokens of each.  n_groups: the parts into which places where
      tokens of both end cut the text, and groups_sha256 the checksum of these
      groups' ids.  n_links: pairs of tokens that share bytes.
    - count_sum: over the links, how many documents hold the link's pair of ids.
    - n_best: links whose pair has the highest such count of all pairs with its A id.

    Null and empty texts, and texts that a tokenizer does not restore byte by
    byte, have zeros and an empty checksum.  Repeated rows count as often as
    they occur; keys may repeat or be null.
    """
    spark = docs.sparkSession
    folder = os.path.dirname(default_tokenizer()) if tokenizer is None or pieces is None else ""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as a, open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    document = T.StructType([T.StructField("key", docs.schema[key].dataType), *DOCUMENT, T.StructField("groups_sha256", T.StringType())])
    row = T.StructType([T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("data", T.BinaryType()), T.StructField("docs", T.ArrayType(document))])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of documents: one row with each document's pairs (part -1), and one for each run."""
        both, out, block = TokenPairs(*models.value), to_arrow_schema(row), TaskContext.get().partitionId() << 32
        held, documents, size = [], [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            nonlocal held, documents, size, block
            text_of, pair, links = (np.concatenate(x) for x in zip(*held))
            known, code, n = np.unique(pair, return_inverse=True, return_counts=True)
            part = (mix((known >> both.shift).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            first = np.searchsorted(text_of, np.arange(sum(map(len, documents)) + 1))
            steps = np.diff(code, prepend=0)
            starts = first[:-1][np.diff(first) > 0]
            steps[starts] = code[starts]
            content = [pack_numbers(x) for x in (np.diff(first), steps, links, part)]
            rows = [{"block": block, "part": -1, "data": b"".join(len(x).to_bytes(8, "little") + x for x in content), "docs": list(chain(*documents))}]
            order = np.argsort(part, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
                rows.append({"block": block, "part": int(part[some[0]]), "data": _run(known[some], n[some]), "docs": None})
            held, documents, size, block = [], [], 0, block + 1
            yield pa.RecordBatch.from_pylist(rows, schema=out)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, texts in text_slices(batch.column(1).to_pylist()):
                counts, digests, text_of, pair, links = both.align(texts)
                held.append((text_of + sum(map(len, documents)), pair, links))
                documents.append([dict(zip(document.names, x)) for x in zip(keys[at : at + len(texts)], *counts.tolist(), digests)])
                size += len(pair) + len(texts)
                if size >= BLOCK_PAIRS:
                    yield from finish()
        if documents:
            yield from finish()

    def count(table: pa.Table) -> pa.Table:
        """The runs of one part with the corpus's counts in place of their own; twice the count, plus one for the highest of its first id."""
        runs = [_read_run(x) for x in table.column("data").to_pylist()]
        pairs, totals = merge_runs(runs)
        owner = pairs >> shift
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(owner))))
        marked = totals * 2 + (totals == highest)
        back = [marked[np.searchsorted(pairs, p)] for p, _ in runs]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "data": pa.array([pack_numbers(np.concatenate([x & 0xFFFFFFFF, x >> 32])) for x in back], pa.binary())})

    result = T.StructType([T.StructField(key, document["key"].dataType), *DOCUMENT, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), document["groups_sha256"]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows sorted by block and part, each document's sums over its links."""
        out, documents, marked = to_arrow_schema(result), None, None

        def finish() -> pa.RecordBatch:
            pairs_of, steps, links, _ = content
            last = np.cumsum(pairs_of)
            sums = np.cumsum(steps)
            begin = (last - pairs_of)[pairs_of > 0]
            code = sums - np.repeat(np.where(begin > 0, sums[begin - 1], 0), pairs_of[pairs_of > 0]) if len(steps) else sums
            found = marked[code]
            add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], last])])
            fields = dict(zip(document.names, documents.flatten()))
            columns = [fields[x] for x in document.names[:-1]] + [pa.array(add(links * (found & 1))), pa.array(add(links * (found >> 1))), fields["groups_sha256"]]
            return pa.RecordBatch.from_arrays(columns, schema=out)

        for batch in batches:
            for k in range(batch.num_rows):
                part, data = batch.column("part")[k].as_py(), batch.column("data")[k].as_py()
                if part < 0:
                    if documents is not None:
                        yield finish()
                    documents, content = batch.column("docs")[k].values, []
                    while data:
                        size = int.from_bytes(data[:8], "little")
                        content.append(unpack_numbers(data[8 : 8 + size]))
                        data = data[8 + size :]
                    marked = np.zeros(len(content[3]), np.int64)
                else:
                    low, high = unpack_numbers(data).reshape(2, -1)
                    marked[content[3] == part] = high << 32 | low
        if documents is not None:
            yield finish()

    shift = int(sentencepiece.SentencePieceProcessor(model_proto=models.value[1]).get_piece_size()).bit_length()
    blocks = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(store, row).checkpoint()
    counted = blocks.where("part >= 0").select("block", "part", "data").groupBy("part").applyInArrow(count, "block long, part int, data binary")
    both = blocks.where("part < 0").unionByName(counted, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "part").mapInArrow(judge, result)
