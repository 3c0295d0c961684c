import random
from itertools import product

import numpy as np

from tests.llm.texts import SCHEMA, words
from tidemark.llm.line_field import FEATURES, WEIGHTS, _Chains, _codes, learn_quality, line_features, text_quality


def made_up(good, rng):
    """Plain sentences, or lines with signs after each word and shouted words."""
    lines = [words(rng.randrange(3, 12), rng.random(), 300).capitalize() + "." for _ in range(rng.randrange(1, 9))]
    if not good:
        bad = rng.randrange(len(lines)) if len(lines) > 2 else 0
        lines[bad:] = [" ".join(w + "!!" for w in x.upper().split()) for x in lines[bad:]]
    return "\n".join(lines)


def test_marginals_against_all_labellings():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 16, (n, FEATURES)).astype(np.int8) for n in (3, 1, 5)]
    weights, stay = rng.normal(size=WEIGHTS) * 0.3, np.array([0.7, -0.4])
    chance, expected = _Chains(texts).marginals(weights, stay)
    plain, kept = [], np.zeros(2)
    for text in texts:
        own = weights[_codes(text)].sum(axis=1)
        paths = np.array(list(product((0, 1), repeat=len(text))))
        both = [((paths[:, 1:] == y) & (paths[:, :-1] == y)).sum(axis=1) for y in (1, 0)]
        weight = np.exp(paths @ own + both[0] * stay[0] + both[1] * stay[1])
        weight /= weight.sum()
        plain += (weight @ paths).tolist()
        kept += [weight @ b for b in both]
    assert np.allclose(chance, plain) and np.allclose(expected, kept)


def test_held_out_quality(spark):
    rng = random.Random(3)
    rows = [(i, made_up(i % 3 > 0, rng), "en", "s") for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "good")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240) if i % 4] + [(None, 1), (1, None), (999, 0)],
                                   "doc_id long, quality int")
    field = learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", text_quality("text", field).alias("score")).collect()}
    held_out = [i for i in scores if not i % 4]
    assert sum((scores[i] >= 0.7) == (i % 3 > 0) for i in held_out) >= 0.95 * len(held_out)


def test_odd_texts(spark):
    texts = [None, "", "\n\n", "x" * 50_000, "a\n" * 4000, "é"]
    assert [len(line_features(t)[0]) for t in texts] == [1, 1, 3, 1, 4001, 1]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] * 2, SCHEMA)
    field = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.score for r in docs.select(text_quality("text", field).alias("score")).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(text_quality("text", field)).collect() == []
