"""Groups of documents with nearly the same word n-grams: an exact Jaccard join on prefix trees.

The n-gram hashes are cut into as many ranges as two similar sets may differ
in, and more, so two such sets agree in all n-grams of some range.  Only sets
that do are candidates; one common n-gram, which unlike texts share often, is
not enough.  Candidates that hang together form a family; its sets, all in one
order with the commonest n-grams first, go into a prefix tree, where sets with
the same beginning share a path.  Another set walks down the tree and carries the overlap so far;
a branch whose remaining n-grams can't bring the overlap up to what the
threshold asks is cut.

Sets with equal content are one set from the start.  A large family is split
into blocks, each pair of which is a task of its own.  Only links that connect
what was not yet connected leave a task, so a group of n near copies gives
about n links rather than n squared, and the groups stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import Texts, find_words, hash_words, map_texts, mix, shingle_sets, text_blocks
from .components import connected_components
from .frequent import most_frequent

FREQUENT = 1 << 17
BLOCK_SETS, BLOCK_NGRAMS = 500, 1_000_000
MET_SETS = 1 << 20


def ngram_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams."""
    found = find_words(texts)
    for x in shingle_sets(hash_words(texts, found), found.first, words):
        x = np.sort(x)
        yield x[np.append(True, x[1:] != x[:-1])[: len(x)]]


def frequent_ngrams(docs: DataFrame, words: int, most: int = FREQUENT) -> np.ndarray:
    """The hashes of the most frequent n-grams, from the rarest to the commonest of them.

    An n-gram that a task meets in one document only is not counted there, so
    little is shuffled.  The order only has to be the same for all documents;
    how well it tells frequency decides speed, never results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for _, _, texts in text_blocks(batch.column(0)) for x in ngram_sets(texts, words)]
            if sets:
                every = np.sort(np.concatenate(sets))
                first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
                n = np.diff(np.append(first, len(every)))
                yield pa.RecordBatch.from_arrays([pa.array(every[first][n > 1].view(np.int64)), pa.array(n[n > 1])], names=["ngram", "n"])

    counts = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).checkpoint()
    return most_frequent(counts, "ngram", most).toPandas()["ngram"].to_numpy(np.int64).view(np.uint64)[::-1]


class NgramOrder:
    """Sorts sets by the common order: n-grams that are not frequent by hash, then the frequent ones."""

    def __init__(self, frequent: np.ndarray):
        self.place = np.argsort(frequent)
        self.hashes = frequent[self.place]

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where n-grams stand among the frequent ones, and which of them do."""
        if not len(self.hashes):
            return np.zeros(len(ngrams), np.int64), np.zeros(len(ngrams), bool)
        at = np.minimum(np.searchsorted(self.hashes, ngrams), len(self.hashes) - 1)
        return at, self.hashes[at] == ngrams

    def sort(self, ngrams: np.ndarray) -> np.ndarray:
        at, common = self.locate(ngrams)
        return np.concatenate([ngrams[~common], ngrams[common][np.argsort(self.place[at[common]])]])


def set_id(ngrams: np.ndarray) -> int:
    """A hash of the set's content."""
    spread = mix(ngrams + np.uint64(99))
    return int(mix(np.bitwise_xor.reduce(spread, keepdims=True) + ngrams.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def range_hashes(ngrams: np.ndarray, rare: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts by range, of which sets at least ``percent`` similar have one in common.

    How many ranges there are depends on the size, so each set is cut twice:
    for its own size class with the next smaller and with the next larger one.
    Two sets that differ in ``unlike`` n-grams agree in all but ``unlike``
    ranges, more than ``spare`` of them.  So each set can leave out the
    ``spare`` parts with the fewest ``rare`` n-grams: parts are ranked by their
    content alone, and the best one that both have stays in both.
    """
    step = np.log(100.01 / percent)
    own, spread, out = int(np.log(len(ngrams)) / step), mix(ngrams), [ngrams[:0]]
    for size in (own - 1, own):
        unlike = 2 * (int(np.exp((size + 2) * step)) + 1) * (100 - percent) // (100 + percent)
        spare = 1 + unlike // 2
        ranges = unlike + 1 + spare
        at = (((ngrams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        content, weight = np.zeros(ranges, np.uint64), np.zeros(ranges, np.int64)
        content[at[first]] = np.add.reduceat(spread, first)
        weight[at[first]] = np.add.reduceat(rare.astype(np.int64), first)
        names = mix(content ^ mix(np.arange(ranges, dtype=np.uint64) + np.uint64((size + 2) << 32)))
        out.append(names[np.lexsort((names, weight))[spare:]])
    return np.concatenate(out)


def least_overlap(sizes, percent: int):
    """Common n-grams that two sets of together ``sizes`` need for a similarity of ``percent``."""
    return -(-percent * sizes // (100 + percent))


class PrefixTree:
    """Sets of n-grams, commonest first, as paths of a compressed tree whose nodes lie level by level."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.ngrams = np.unique(np.concatenate(sets))
        paths = np.split(codes, np.cumsum([len(x) for x in sets])[:-1])
        level = [(0, list(range(len(sets))), -1)]
        self.levels = []
        while level:
            tokens, nodes, below = [], [], []
            for depth, members, parent in level:
                groups: dict = {}
                for k in members:
                    if len(paths[k]) > depth:
                        groups.setdefault(int(paths[k][depth]), []).append(k)
                for group in groups.values():
                    one, end = paths[group[0]], min(len(paths[k]) for k in group)
                    for k in group[1:]:
                        unlike = np.flatnonzero(one[depth:end] != paths[k][depth:end])
                        end = depth + int(unlike[0]) if len(unlike) else end
                    sizes = [len(paths[k]) for k in group]
                    whole = [k for k in group if len(paths[k]) == end]
                    nodes.append((parent, end - depth, end, min(sizes), max(sizes), whole[0] if whole else -1))
                    tokens.append(one[depth:end])
                    if len(group) > len(whole):
                        below.append((end, [k for k in group if len(paths[k]) > end], len(nodes) - 1))
            if nodes:
                self.levels.append((np.concatenate(tokens), np.array(nodes)))
            level = below

    def similar(self, ngrams: np.ndarray) -> np.ndarray:
        """The sets at least ``percent`` similar to ``ngrams``."""
        at = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
        inside = np.zeros(len(self.ngrams), bool)
        inside[at[self.ngrams[at] == ngrams]] = True
        found, overlap, alive = [], np.zeros(1, np.int64), np.ones(1, bool)
        for tokens, nodes in self.levels:
            parent, length, depth, least, most, ends = nodes.T
            live = alive[parent]
            starts = np.cumsum(length) - length
            if live.mean() > 0.3:
                own = np.add.reduceat(inside[tokens].astype(np.int64), starts)
            else:
                own = np.zeros(len(nodes), np.int64)
                for k in np.flatnonzero(live).tolist():
                    own[k] = np.count_nonzero(inside[tokens[starts[k] : starts[k] + length[k]]])
            overlap = overlap[parent] + own
            hit = live & (ends >= 0) & (overlap >= least_overlap(len(ngrams) + depth, self.percent))
            found.append(ends[hit])
            alive = live & (overlap + np.minimum(len(ngrams) - overlap, most - depth) >= least_overlap(len(ngrams) + least, self.percent))
            if not alive.any():
                break
        return np.concatenate(found)


def spanning_links(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links between similar sets, of one block or of different ones if there are two, that join what was apart."""
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    kinds, links = np.unique(blocks), []
    stored = np.flatnonzero(blocks == kinds[0])
    tree = PrefixTree([sets[k] for k in stored], percent)
    for k in range(len(sets)) if len(kinds) == 1 else np.flatnonzero(blocks != kinds[0]).tolist():
        for other in stored[tree.similar(sets[k])].tolist():
            a, b = root(k), root(other)
            if a != b:
                parent[a] = b
                links.append((int(ids[k]), int(ids[other])))
    return links


def star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by part and set, an edge from each set to the first one with the same part."""
    last, hub = None, None
    for batch in batches:
        if batch.num_rows:
            part, member = (batch.column(k).to_numpy() for k in (0, 1))
            new = np.append(part[0] != last, part[1:] != part[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(part)), -1))
            hubs = np.where(first >= 0, member[first], hub if hub is not None else 0)
            last, hub = part[-1], hubs[-1]
            edges = np.unique(np.stack([member, hubs])[:, member != hubs], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key, n_shingles (distinct word n-grams) and component_id.

    Words are compared with A-Z as a-z.  A text of fewer than ``words`` words
    has its whole sequence as its one n-gram.  Documents link when their sets'
    Jaccard similarity is at least ``percent`` per cent, and component_id is the
    least key that links lead to.  A null, empty or wordless text has no
    n-grams, links with nothing and keeps its own key; a null key stays null
    and lends its group no id.  Repeated rows stay and share a component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    order = spark.sparkContext.broadcast(NgramOrder(frequent_ngrams(docs, words)))

    def digest(texts: Texts) -> list:
        found = [(len(x), set_id(x) if len(x) else None) for x in ngram_sets(texts, words)]
        return [list(x) for x in zip(*found)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's parts; of equal sets that a task meets, the first one's."""
        met: set = set()
        for batch in batches:
            for _, _, texts in text_blocks(batch.column(0)):
                met = met if len(met) < MET_SETS else set()
                ids, hashes = [], []
                for x in ngram_sets(texts, words):
                    if len(x) and (name := set_id(x)) not in met:
                        met.add(name)
                        ids.append(name)
                        hashes.append(range_hashes(x, ~order.value.locate(x)[1], percent).view(np.int64))
                if ids:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.repeat(ids, list(map(len, hashes))))], names=["part", "set"])

    digests = map_texts(docs, "text", digest, T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set", T.LongType())])).checkpoint()
    sets = digests.where("key is not null and set is not null").groupBy("set").agg(F.min("key").alias("key"), F.max("n_shingles").alias("n"))
    shared = docs.where("key is not null").select("text").mapInArrow(parts, "part long, set long").repartition("part").sortWithinPartitions("part", "set")
    families = connected_components(shared.mapInArrow(star_edges, "a long, b long"))

    members = families.withColumnRenamed("node", "set").join(sets, "set").checkpoint()
    size = members.groupBy("root").agg(F.expr(f"cast(greatest(1, ceil(count(*) / {BLOCK_SETS}), ceil(sum(n) / {BLOCK_NGRAMS})) as int)").alias("blocks"))
    chosen = members.join(size, "root").select("key", "set", "root", "blocks")

    def whole_sets(texts: Texts) -> list:
        found = [(set_id(x), order.value.sort(x)[::-1].tobytes()) if len(x) else (None, None) for x in ngram_sets(texts, words)]
        return [list(x) for x in zip(*found)]

    full = map_texts(docs.join(chosen, "key"), "text", whole_sets, T.StructType([T.StructField("found", T.LongType()), T.StructField("ngrams", T.BinaryType())]))
    full = full.where("found = set").withColumn("block", F.pmod(F.xxhash64("set"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    full = full.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set", "ngrams")

    def join(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("set").to_numpy(), return_index=True)
        data = table.column("ngrams").take(pa.array(at)).to_pylist()
        links = spanning_links(ids, table.column("block").to_numpy()[at], [np.frombuffer(x, np.uint64) for x in data], percent) if len(ids) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = full.groupBy("root", "low", "high").applyInArrow(join, "a long, b long")
    groups = connected_components(links)
    rooted = digests.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set")).select("key", "n_shingles", "root")
    least = rooted.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return rooted.join(least, "root", "left").select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("least", "key")).alias("component_id"))
