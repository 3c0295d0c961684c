import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import SCHEMA, documents, words
from tidemark.llm import bloom_model
from tidemark.llm.bloom_model import fit_bloom_model, score_texts, word_counts


def plain_tokens(text):
    return (text or "").encode().lower().split() + [b" "]


def fit(docs):
    counts = word_counts(docs)
    return fit_bloom_model(docs, counts)


def pair_counts(model, pairs):
    """Counts that the filter gives for pairs of words."""
    blocks = {r.block: np.frombuffer(r.pairs, np.uint8) for r in model.blocks.collect()}
    hashes = bloom_model.pair_hashes(*(bloom_model.word_hashes(list(words)) for words in zip(*pairs)))
    levels = [bloom_model.pair_levels(blocks[int(h) >> 64 - model.block_bits], np.array([h]).astype(np.uint32)) for h in hashes]
    return bloom_model.level_counts(np.concatenate(levels))


@pytest.mark.parametrize("block", [1 << 16, 40])
def test_exact_parts_match_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(bloom_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(bloom_model, "CHUNK_BYTES", 50 * block)
    monkeypatch.setattr(bloom_model, "HELD", 50)
    texts = [words(random.Random(i).randrange(200), i, 20 + 40 * (i % 9)) for i in range(60)] + [None, "", "Unseen\x1cword É x"]
    docs = documents(spark, texts).withColumnRenamed("source", "n")
    model = fit(docs.where("doc_id % 10 <> 0"))
    seen = Counter(t for i, text in enumerate(texts) if i % 10 for t in plain_tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    assert (model.total, model.distinct) == (total, distinct)
    got = score_texts(docs, model).collect()
    assert len(got) == len(texts)
    for row in got:
        own = plain_tokens(texts[row.doc_id])
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(seen[t] > 0 for t in own))
        assert row.base_score == pytest.approx(base, abs=1e-6) and row.score < 0


def test_filter_gives_back_counts_and_order_matters(spark):
    ordered = " ".join(f"a{i % 50} b{i % 50}" for i in range(400))
    docs = documents(spark, [ordered] * 40 + [words(100, i) for i in range(20)])
    model = fit(docs)
    found = pair_counts(model, [(b"a3", b"b3"), (b"b3", b"a3")])
    assert 256 <= found[0] <= 512 and found[1] < 4  # seen 320 times and never
    shuffled = ordered.split()
    random.Random(1).shuffle(shuffled)
    scores = {r.doc_id: r for r in score_texts(documents(spark, [ordered, " ".join(shuffled)]), model).collect()}
    assert scores[0].score > scores[0].base_score > scores[1].score - 400
    assert scores[0].score > scores[1].score + 100


def test_rare_words_keep_their_pairs(spark):
    frequent = [" ".join(f"f{i}" for i in range(9000))] * 4
    docs = documents(spark, frequent + [" ".join(f"a{i} b{i}" for i in range(500))] * 3)
    right, wrong = (" ".join(f"a{i} b{(i + k) % 500}" for i in range(500)) for k in (0, 7))
    scores = {r.doc_id: r.score for r in score_texts(documents(spark, [right, wrong]), fit(docs)).collect()}
    assert scores[0] > scores[1] + 500


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", None, None)] * 2, SCHEMA)
    model = fit(docs.limit(0))
    assert [r.n_known for r in score_texts(docs, model).collect()] == [0, 0]
    model = fit(docs)
    assert score_texts(docs.limit(0), model).collect() == []
