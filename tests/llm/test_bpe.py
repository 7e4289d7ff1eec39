"""Token ids against the tokenizers library, and texts back from them."""

import array
import random

import pytest
from tokenizers import Tokenizer

from retainlab.llm.bpe import default_tokenizer, encode_texts

TEXTS = [
    "", " ", "Hello world, it's 12:30!", "  two  spaces \n\n\t tabs\r\n", "naïve Straße 東京 العربية हिन्दी 👩‍👩‍👧 ½²³", "a" * 3000,
    "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "we'll they'd I'M don't", "  odd spaces\u0000",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_texts_match_the_tokenizers_library(spark, library):
    rng = random.Random(4)
    letters = "abc ABC\n\t'sß東👍é0123.,-  "
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]
    rows = encode_texts(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(r["text"], add_special_tokens=False).ids
        assert array.array("I", bytes(r["token_ids"])).tolist() == ids
        assert r["decoded_text"] == library.decode(ids, skip_special_tokens=False)


def test_null_texts_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "a", 4)], "doc_id long, text string, token_ids int")
    rows = encode_texts(spark, docs).collect()
    assert sorted((str(r["doc_id"]), r["decoded_text"], len(r["token_ids"])) for r in rows) == [("1", "", 0), ("1", "", 0), ("None", "a", 4)]
    assert encode_texts(spark, docs.limit(0)).count() == 0
    assert encode_texts(spark, docs, decoded=None).columns == ["doc_id", "text", "token_ids"]
