"""Personal data in texts, and the terms that give it away.

Patterns find the protected entities themselves: e-mail and IP addresses, card
and phone numbers.  A term beside them can reveal the same: if a name stands in
few documents and nearly always near one phone number, reading the name tells
the number.  How much is measured over the whole corpus.  A term t reveals

    1 - log p(e | t) / log p(e)

of an entity e's information, where p(e | t) is the chance that a document with
t holds e near it, and p(e) the share of all documents that hold e.  Terms over
a threshold are generalised to a placeholder, those that tell nearly all are
removed.

Most addresses and numbers occur once or twice, so shares alone say little.
p(e | t) is the chance that any entity of e's kind stands near t, times the
chance that it is e, and each is drawn towards its value over all terms by the
weight of half a document.  Copies don't make a coincidence a rule: documents
in which t and e have the same surroundings weigh as much as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .blocks import Texts, code_points, find_words, hash_words, text_blocks, without_marks

KINDS = ("email", "ip", "card", "phone", "term", "removed")
NEAR = 8
PRIOR = 0.5
GENERALISE, REMOVE = 0.8, 0.95
# Up to so many terms are looked up in each task; more are joined by a shuffle.
MOST_TERMS = 1 << 22

# An address has one @, so each @ is tried once with all that may stand before it.
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TERM = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")

SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of addresses and numbers, by kind and place; those of a kind don't overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in NAME_LETTERS:
            start -= 1
        if start < at and (host := MAIL_HOST.match(text, at)):
            spans.append((0, start, host.end()))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    if DIGIT.search(text):
        spans += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split("."))]
        spans += [(2, m.start(), m.end()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return spans


def _surroundings(text: str, start: int, end: int) -> tuple[list[str], list[str]]:
    """The nearest words on both sides of a span."""
    return TERM.findall(text[max(0, start - 400) : start])[-NEAR:], TERM.findall(text[end : end + 400])[:NEAR]


def hash_terms(terms: list[str]) -> np.ndarray:
    data = [t.encode() for t in terms]
    texts = Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    return hash_words(texts, find_words(texts)).view(np.int64)


def locate_entities(docs: DataFrame) -> DataFrame:
    """For each (key, text): key, spans, and what stands near them as (kind, entity, term, surroundings).

    All but the kind are hashes.  Term 0 is the entity itself, entity 0 any of
    the kind.  A text has each entity and term once, with the first surroundings.
    """
    near = T.ArrayType(T.StructType([T.StructField(x, T.LongType()) for x in ("kind", "entity", "term", "place")]))
    schema = T.StructType([docs.schema["key"], T.StructField("spans", SPAN), T.StructField("near", near)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            found, pairs, words = [], [], []
            for text in batch.column(1).to_pylist():
                spans, rows = find_personal(text or ""), []
                for kind, start, end in spans:
                    left, right = _surroundings(text, start, end)
                    body = text[start:end].lower() if kind < 2 else _digits(text[start:end])
                    first = len(words)
                    words += [f"{kind}:{body}".replace(" ", ""), "\x00".join([*left, "\x01", *right]), *dict.fromkeys(left + right)]
                    rows.append((kind, first, len(words)))
                found.append(spans)
                pairs.append(rows)
            hashes = hash_terms(words).tolist() if words else []
            near_rows = []
            for rows in pairs:
                first_place: dict = {}
                for kind, a, b in rows:
                    for term in (0, *hashes[a + 2 : b]):
                        for entity in (0, hashes[a]):
                            first_place.setdefault((kind, entity, term), hashes[a + 1])
                near_rows.append([(*x, place) for x, place in first_place.items()])
            as_dicts = lambda rows, names: [[dict(zip(names, x)) for x in row] for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(as_dicts(found, ("kind", "start", "end")), out.field(1).type),
                                              pa.array(as_dicts(near_rows, ("kind", "entity", "term", "place")), out.field(2).type)], schema=out)

    return docs.select("key", "text").mapInArrow(run, schema)


class TermSet:
    """Hashes of terms, to find them among many words.

    A table of 32 bits or more for each term rules out nearly all other words,
    the sorted hashes the rest.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.view(np.uint64))
        self.shift = np.uint64(64 - max(10, len(self.hashes).bit_length() + 5))
        cells = self.hashes >> self.shift
        self.bits = np.zeros(1 << (61 - int(self.shift)), np.uint8)
        np.bitwise_or.at(self.bits, (cells >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Which of ``hashes`` are terms."""
        cells = hashes >> self.shift
        likely = np.flatnonzero(self.bits[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1)
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        return likely[self.hashes[at] == hashes[likely]]


def term_set(terms: DataFrame) -> TermSet | None:
    """The hashes in column ``term``, or None if they are too many for a task's memory."""
    distinct = terms.select("term").distinct()
    return TermSet(distinct.toPandas()["term"].to_numpy(np.int64)) if distinct.count() <= MOST_TERMS else None


def find_terms(column: pa.Array, terms: TermSet | None) -> Iterator[tuple]:
    """For pieces of a text column, the words that are ``terms``, or all: first row, texts, words, hashes, and which of them and of the texts."""
    for row, _, texts in text_blocks(column):
        plain = without_marks(texts)
        words = find_words(plain)
        hashes = hash_words(plain, words)
        hit = np.arange(len(hashes)) if terms is None else terms.places(hashes)
        if len(hit):
            yield row, texts, words, hashes, hit, np.searchsorted(words.first, hit, "right") - 1


def count_terms(docs: DataFrame, terms: TermSet | None) -> DataFrame:
    """In how many texts each of the terms stands (term, term_docs); of all words if the terms are None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if terms is None or len(terms.hashes) else ():
            for _, _, _, hashes, hit, text in find_terms(batch.column(1), terms):
                order = np.lexsort((text, hashes[hit]))
                term, text = hashes[hit][order], text[order]
                new = np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))
                term, n = np.unique(term[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])

    return docs.select("key", "text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("term_docs"))


def locate_terms(docs: DataFrame, terms: TermSet | None) -> DataFrame:
    """Places (key, term, start, end) of the terms; of all words if they are None."""
    schema = T.StructType([docs.schema["key"], *(T.StructField(x, T.LongType()) for x in ("term", "start", "end"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if terms is None or len(terms.hashes) else ():
            for row, texts, words, hashes, hit, text in find_terms(batch.column(1), terms):
                place = code_points(texts.data)
                base = place[texts.bounds[text]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + text)), pa.array(hashes[hit].view(np.int64)),
                    pa.array(place[words.starts[hit]] - base), pa.array(place[words.ends[hit]] - base)], schema=to_arrow_schema(schema))

    return docs.select("key", "text").mapInArrow(run, schema)


def telling_terms(docs: DataFrame, entities: DataFrame, generalise: float = GENERALISE) -> DataFrame:
    """Terms that reveal at least ``generalise`` of some entity's information, and how much (term, revealed)."""
    total = entities.count()
    together = (entities.select(F.explode("near").alias("x")).groupBy("x.kind", "x.entity", "x.term", "x.place").agg(F.count("*").alias("docs"))
                .groupBy("kind", "entity", "term").agg(F.count("*").alias("places"), F.sum("docs").alias("docs")).checkpoint())
    kinds = together.where("entity = 0 and term = 0").select("kind", F.col("docs").alias("kind_docs"))
    holds = together.where("entity <> 0 and term = 0").select("kind", "entity", F.col("docs").alias("entity_docs"))
    beside = together.where("entity = 0 and term <> 0").select("kind", "term", F.col("docs").alias("beside_docs"))
    # A common word stands near many entities, but in few different ways.
    ways = together.where("entity <> 0 and term <> 0").join(holds, ["kind", "entity"]).select("kind", "term", "places", "docs", "entity_docs").distinct()
    known = count_terms(docs, term_set(beside))
    weight = F.col("places") / F.col("docs")
    of_kind = (weight * F.col("beside_docs") + PRIOR * F.col("kind_docs") / total) / (weight * F.greatest("term_docs", "beside_docs") + PRIOR)
    of_entity = (weight * F.col("docs") + PRIOR * F.col("entity_docs") / F.col("kind_docs")) / (weight * F.col("beside_docs") + PRIOR)
    revealed = 1 - F.log(of_kind * of_entity) / F.log(F.col("entity_docs") / F.lit(total + 1))
    return (ways.join(beside, ["kind", "term"]).join(known, "term").join(F.broadcast(kinds), "kind")
            .groupBy("term").agg(F.max(revealed).alias("revealed")).where(F.col("revealed") >= generalise))


def row_content(key: str, text: str) -> Column:
    """A row's key with a hash of its text: rows equal in both have the same spans, rows that only share a key have not."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))


def spans_by_content(docs: DataFrame, key: str, text: str, generalise: float = GENERALISE) -> DataFrame:
    """The spans of every row, with its :func:`row_content` as key."""
    docs = docs.select(row_content(key, text).alias("key"), F.col(text).alias("text"))
    entities = locate_entities(docs).checkpoint()
    telling = telling_terms(docs, entities, generalise).checkpoint()
    kind = F.when(F.col("revealed") >= REMOVE, KINDS.index("removed")).otherwise(KINDS.index("term"))
    terms = locate_terms(docs, term_set(telling)).join(telling, "term").groupBy("key").agg(F.collect_set(F.struct(kind.alias("kind"), "start", "end")).alias("terms"))
    return entities.select("key", "spans").join(terms, "key", "left").select(
        "key", F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(SPAN)))).alias("spans"))


def find_disclosures(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise: float = GENERALISE) -> DataFrame:
    """Every row's key with its spans: an array of (kind, start, end), kinds by their place in ``KINDS``.

    Places are in characters, the end excluded, in order of kind and start.
    Null and empty texts have no spans.  Keys may repeat or be null; each row
    has the spans of its own text.
    """
    return spans_by_content(docs, key, text, generalise).select(F.col("key.key").alias(key), "spans")


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with a placeholder for each span, or nothing for removed terms; of overlapping spans the first, then the longest, is named."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]" if KINDS[kind] != "removed" else ""]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with personal data and revealing terms replaced in the text.

    Only rows with spans are changed.  Keys may repeat or be null.
    """
    spans = spans_by_content(docs, key, text).where(F.size("spans") > 0).select(
        F.col("key").alias("_content"), F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("_spans")).dropDuplicates(["_content"])
    names = docs.columns
    joined = docs.join(spans, row_content(key, text) == F.col("_content"), "left").select(*names, "_spans")
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = to_arrow_schema(schema), names.index(text)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = [[tuple(s.values()) for s in row or ()] for row in batch.column(len(names)).to_pylist()]
            clean = pa.array([redact(t, s) for t, s in zip(texts, spans)], out.field(at).type)
            yield pa.RecordBatch.from_arrays([clean if k == at else batch.column(k) for k in range(len(names))], schema=out)

    return joined.mapInArrow(run, schema)
