"""Personal data against the plain patterns, and terms that give it away.  All names and numbers are made up."""

import random
import re

import numpy as np

from retainlab.llm import disclosure
from retainlab.llm.disclosure import KINDS, TermSet, find_disclosures, find_personal, passes_luhn, redact, sanitise

SCHEMA = "doc_id long, text string"
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def by_patterns(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = [
        lambda s: True, lambda s: all(int(x) <= 255 for x in s.split(".")),
        lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s)), lambda s: 9 <= len(digits(s)) <= 15,
    ]
    return [(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if checks[k](m[0])]


def test_spans_match_the_patterns_on_random_texts():
    rng = random.Random(1)
    pieces = ["a.b@c.de", "@", ".", "+", "-", " ", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "+49 (30) 123456", "7", "x", "é", "0", "..", "@a.b@c.d", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert find_personal(text) == by_patterns(text), text


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_a_name_that_always_stands_by_one_number_is_removed(spark):
    rng = random.Random(2)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(40)], k=12))
    docs = [(k, f"{filler()} Quillfeather +1 555 010 9999 {filler()}") for k in range(6)] + [(k, filler()) for k in range(10, 200)]
    found = {r["doc_id"]: r["spans"] for r in find_disclosures(spark.createDataFrame(docs, SCHEMA)).collect()}
    texts = dict(docs)
    terms = {texts[key][s["start"] : s["end"]] for key, spans in found.items() for s in spans if KINDS[s["kind"]] in ("term", "removed")}
    assert terms == {"Quillfeather"}
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert all("Quillfeather" not in clean[k] and "[PHONE]" in clean[k] for k in range(6))
    assert all(clean[k] == texts[k] for k in range(10, 200))


def test_names_beside_data_that_occur_once_are_found(spark):
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(40)], k=12))
    docs = [(1, f"{filler()} Quillfeather quill@inn.example {filler()}"), (2, f"{filler()} Marrowby +1 555 010 7777 {filler()}"), (3, f"{filler()} Marrowby {filler()}")]
    docs += [(k, filler()) for k in range(10, 1000)]
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert "[TERM] [EMAIL]" in clean[1] and "[TERM] [PHONE]" in clean[2] and "[TERM]" in clean[3]
    assert all(clean[k] == text for k, text in docs[3:])
    assert all(len(clean[k].split("word")) == 25 for k in (1, 2, 3))


def test_copies_of_one_text_weigh_as_one(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(40)], k=12))
    one = f"{filler()} Quillfeather quill@inn.example {filler()}"
    found = find_disclosures(spark.createDataFrame([(k, one) for k in range(9)] + [(k, filler()) for k in range(10, 1000)], SCHEMA)).where("size(spans) > 0").collect()
    assert len(found) == 9 and all("removed" not in [KINDS[s["kind"]] for s in r["spans"]] for r in found)


def test_rows_that_share_a_key_are_masked_by_their_own_text(spark):
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choices([f"word{k}" for k in range(40)], k=12))
    texts = ["word1 quill@inn.example word2", "word3 word4 word5 word6 +1 555 010 7777 word7 10.1.2.3", "word8 Quillfeather quill@inn.example"]
    docs = spark.createDataFrame([(key, text) for key in (1, None) for text in texts] + [(k, filler()) for k in range(10, 1000)], SCHEMA)
    clean = sanitise(docs).where("doc_id is null or doc_id = 1").collect()
    for key in (1, None):
        assert {r["text"] for r in clean if r["doc_id"] == key} == {"word1 [EMAIL] word2", "word3 word4 word5 word6 [PHONE] word7 [IP]", "word8 [TERM] [EMAIL]"}


def test_redact_names_the_first_of_overlapping_spans():
    assert redact("a 1.2.3.4 b", [(1, 2, 9), (2, 4, 9)]) == "a [IP] b"
    assert redact(None, []) is None


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "me@here.org", 3), (4, "me@here.org", 4), (4, "me@here.org", 4)], SCHEMA + ", spans int")
    found = find_disclosures(docs).collect()
    assert sorted((str(r["doc_id"]), len(r["spans"])) for r in found) == [("1", 0), ("2", 0), ("4", 1), ("4", 1), ("None", 1)]
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(1, None, 1), (2, "", 2), (None, "[EMAIL]", 3), (4, "[EMAIL]", 4), (4, "[EMAIL]", 4)], key=str)
    assert find_disclosures(docs.limit(0)).count() == sanitise(docs.limit(0)).count() == 0


def test_term_sets_find_their_terms_and_nothing_else():
    rng = np.random.default_rng(2)
    words = np.unique(rng.integers(0, 1 << 63, 50_000).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    rng.shuffle(words)
    for n in (1, 3000):
        terms = TermSet(words[:n].view(np.int64))
        assert terms.places(words).tolist() == list(range(n))


def test_too_many_terms_are_joined_instead(spark, monkeypatch):
    texts = [(k, f"{'Wendelin' if k % 7 == 0 else 'someone'} lives here, mail w{k % 7}@example.org please") for k in range(60)]
    docs = spark.createDataFrame(texts, SCHEMA)
    usual = sorted(map(str, find_disclosures(docs).collect()))
    monkeypatch.setattr(disclosure, "MOST_TERMS", 0)
    assert sorted(map(str, find_disclosures(docs).collect())) == usual
