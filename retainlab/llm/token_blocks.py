"""Byte-level BPE ids of many texts at once.

The split into words, the hashes of the words and the gathering of their ids
are array operations over about a million characters.  Only words not met
lately go to the tokenizer, so the ids are its own.

The split follows the vocabulary's pattern: contractions ('s, 't, 're, 've,
'm, 'll, 'd); runs of letters, of digits and of other marks, each with one
blank before it; white space, whose last character stands alone if a word
follows.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import regex
from tokenizers import Tokenizer

from .blocks import mix, powers, span_hashes

BLOCK_CHARACTERS = 1 << 20
KNOWN_WORDS = 1 << 20
MARK, LETTER, DIGIT, BLANK = range(4)


class TokenBlock(NamedTuple):
    """Ids of consecutive texts, and where each text's ids begin (one more entry than texts)."""

    ids: np.ndarray
    first: np.ndarray


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    place = np.array([0, 0x800])
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            start, end = (x + place[int(x >= 0xD800)] for x in (m.start(), m.end() - 1))
            kinds[start : end + 1] = kind
    return kinds


_tables: list[np.ndarray] = []


def character_tables() -> list[np.ndarray]:
    """Each character's kind and hash key, made once in a process."""
    if not _tables:
        _tables.extend([_character_kinds(), mix(np.arange(1, 0x110001, dtype=np.uint64))])
    return _tables


def split_words(points: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words begin in code points that hold several texts, of which ``bounds`` are the ends."""
    n = len(points)
    kind = kinds[points]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    new = edge[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    begins = new.copy()
    # The last blank before a word stands alone or, if it is a space, belongs to the word.
    word = np.flatnonzero(new & (kind != BLANK) & ~edge[:n])
    after_blank = word[kind[word - 1] == BLANK]
    begins[after_blank - 1] = True
    joined = after_blank[points[after_blank - 1] == 32]
    begins[joined] = False
    # An apostrophe on its own takes the letters of a contraction with it.
    quote = np.flatnonzero((points == 39) & begins)
    quote = quote[quote + 1 < n]
    quote = quote[(kind[quote + 1] == LETTER) & ~edge[quote + 1]]
    if len(quote):
        a = points[quote + 1]
        second = np.minimum(quote + 2, n - 1)
        b = np.where((quote + 2 < n) & ~edge[second], points[second], 0)
        one = np.isin(a, [ord(x) for x in "stmd"])
        two = ((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))
        hit, size = quote[one | two], np.where(one, 2, 3)[one | two]
        begins[hit + 1] = False
        rest = hit + size
        inside = rest < n
        begins[rest[inside]] = True
    return np.flatnonzero(begins)


def split_at_blanks(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where blanks begin, and with them the word that follows; U+2581 counts as a blank."""
    blank = (points == 32) | (points == 0x2581)
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[bounds[bounds < len(points)]] = True
    return np.flatnonzero(begins)


class WordIds:
    """Ids of texts from the ids of their words, of which those met lately are kept by hash."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self.encode, self.known = encode, {}

    def gather(self, texts: list[str], split: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> TokenBlock:
        joined, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
        if not joined:
            return TokenBlock(np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64))
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = split(points, bounds)
        ends = np.append(starts[1:], len(points))
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(character_tables()[1][points] * powers(len(points) + 1)[0][: len(points)], out=sums[1:])
        hashes, at, which = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        packed = list(map(self.known.get, hashes.tolist()))
        unknown = [k for k, ids in enumerate(packed) if ids is None]
        words = [joined[a:b] for a, b in zip(starts[at[unknown]].tolist(), ends[at[unknown]].tolist())]
        for k, word, ids in zip(unknown, words, self.encode(words)):
            packed[k] = array("I", ids).tobytes()
            if len(word) <= 64:
                self.known[int(hashes[k])] = packed[k]
        flat = np.frombuffer(b"".join(packed), np.uint32)
        size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        begin, count = np.cumsum(size) - size, size[which]
        place = np.cumsum(count)
        ids = flat[np.arange(place[-1]) + np.repeat(begin[which] - (place - count), count)]
        return TokenBlock(ids, np.concatenate([[0], place])[np.searchsorted(starts, bounds)])


class BlockEncoder:
    """Encodes lists of texts with a byte-level tokenizer, given as the JSON text of its file.

    Strings of added tokens inside a text become their ids if ``special``,
    else they are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()} if special else {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.words = WordIds(lambda words: (x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)))

    def _encode(self, texts: list[str]) -> TokenBlock:
        return self.words.gather(texts, lambda points, bounds: split_words(points, bounds, character_tables()[0]))

    def encode(self, texts: list[str]) -> TokenBlock:
        """Ids of all ``texts``; call it with about :data:`BLOCK_CHARACTERS` characters."""
        if not any(s in t for t in texts for s in self.added):
            return self._encode(texts)
        split = [self.specials.split(t) for t in texts]
        counts, parts = np.cumsum([0, *map(len, split)]), [p for x in split for p in x]
        added = list(map(self.added.get, parts))
        plain = self._encode(["" if a is not None else p for p, a in zip(parts, added)])
        pieces = [plain.ids[a:b] if x is None else np.array([x], np.uint32) for x, a, b in zip(added, plain.first[:-1], plain.first[1:])]
        first = np.cumsum([0, *map(len, pieces)])
        return TokenBlock(np.concatenate(pieces), first[counts])


def text_slices(texts: list[str | None], limit: int = BLOCK_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null as empty) of about ``limit`` characters with the first one's place; one text at least."""
    begin, size = 0, 0
    for k, t in enumerate(texts):
        n = len(t or "") + 1
        if k > begin and size + n > limit:
            yield begin, [x or "" for x in texts[begin:k]]
            begin, size = k, 0
        size += n
    if begin < len(texts):
        yield begin, [x or "" for x in texts[begin:]]
