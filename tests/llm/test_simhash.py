import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.llm.texts import SCHEMA, cut_otherwise, documents, in_files, words
from tidemark.llm import simhash
from tidemark.llm.components import components
from tidemark.llm.phrase_index import TEXTS_AT_ONCE


def plain_fingerprint(text, width=4):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprints_match_the_definition():
    for text in [None, "", " \t\n", "One", "a b c", "A b C d", words(700, 1), "é É x " * 300]:
        assert simhash.fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)]
    pairs += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(260)]
    frame = spark.createDataFrame(pairs + [(5, 5), (None, 3), (7, 200)], "a long, b long")
    pairs = [p for p in pairs if p[0] != p[1]]
    expected = groups(pairs, {n for p in pairs for n in p})
    assert {tuple(r) for r in components(frame).collect()} == set(expected.items())
    assert components(frame.where("a is null")).collect() == []


@pytest.mark.parametrize("tree_size", [4096, 16])
def test_links_find_every_chain_within_the_radius(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:30]:
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7)))
            prints.append(p)
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    signed = sorted({p - 2**64 if p >> 63 else p for p in prints})
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    expected = groups(near, {n for p in near for n in p})
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    assert {tuple(r) for r in simhash.near_components(frame, 4).collect()} == set(expected.items())


def test_near_duplicates_against_all_pairs(spark):
    base = words(300, 9)
    texts = [base, base, base + " tail", None, "", "  ", "short text", "Short TEXT", words(200, 2),
             words(5000, 4), base.replace("w1 ", "w2 ", 1)]
    texts += [base.replace(" ", "  ", 3)] * 5
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups(pairs, prints)
    docs = documents(spark, texts).withColumnRenamed("source", "print")
    got = simhash.simhash_near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {
        i: (prints[i], expected[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_odd_rows(spark):
    rows = [(None, "one two three four five", None, None)] * 2 + [(3, None, "en", "s")] * 2 + [(4, "", None, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = simhash.simhash_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(None, None): 2, (3, 3): 2, (4, 3): 1})
    assert Counter(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == Counter([None, 3])
    assert simhash.simhash_near_duplicates(docs.limit(0)).collect() == []
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_same_rows_go_when_files_are_cut_otherwise(spark, tmp_dir):
    kept = simhash.drop_near_duplicates(in_files(spark, [words(40, i % 25) for i in range(100)], tmp_dir))
    with cut_otherwise(spark):
        assert sorted(r.doc_id for r in kept.collect()) == list(range(25))


@F.arrow_udf(LongType())
def rows_together(texts: pa.Array) -> pa.Array:
    return pa.array([len(texts)] * len(texts), pa.int64())


def test_few_texts_pass_to_python_at_a_time(spark, monkeypatch):
    docs = spark.range(0, TEXTS_AT_ONCE + 1, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    kept, materialize = [], simhash.materialize
    monkeypatch.setattr(simhash, "fingerprints", lambda text, width: rows_together(text))
    monkeypatch.setattr(simhash, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    simhash.drop_near_duplicates(docs)
    assert kept[0].agg(F.max("print")).first()[0] == TEXTS_AT_ONCE
