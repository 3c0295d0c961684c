import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import numpy as np
from tests.llm.texts import SCHEMA, documents, words
from tidemark.llm.prefix_bpe import Codec, PrefixEncoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return PrefixEncoder(file.read())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aaabcdehinorst  't.,!\n\té́ßİΣ中😀\x1c\xa0 019<|"), max_size=60))
def test_ids_equal_the_library(library, encoder, text):
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_columns_on_odd_and_long_texts(spark, library):
    rng = random.Random(8)
    syllables = ["th", "ing", "er", "tion", "eau", "sch", "ó", "a", "un", "'s", "0", "!"]
    texts = [None, "", "  \n ", "a<|endoftext|>b <|startoftext|>", "ab" * 30_000, words(5000, 3), "Don't I'LL we've"]
    texts += [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 9))) for _ in range(300)) for _ in range(20)]
    codec = Codec(spark, PATH)
    docs = documents(spark, texts).withColumnRenamed("source", "ids")
    rows = (docs.withColumn("ids", codec.encode("text")).withColumn("decoded", codec.decode("ids"))
            .withColumn("both", codec.encode_and_decode("text")).collect())
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
        assert (row.both.ids, row.both.decoded) == (row.ids, row.decoded)
    empty = spark.createDataFrame([], SCHEMA)
    assert empty.select(codec.decode(codec.encode("text"))).collect() == []
