import random
from collections import Counter

from tests.llm.texts import SCHEMA
from tidemark.llm import shuffle_shards
from tidemark.llm.shuffle_shards import communication_matrix, hypergeometric, shuffle_into_shards


def test_hypergeometric_follows_its_distribution():
    rng = random.Random(3)
    drawn = Counter(hypergeometric(rng, 6, 4, 5) for _ in range(20_000))
    expected = {1: 6, 2: 60, 3: 120, 4: 60, 5: 6}  # ways out of 252
    assert set(drawn) == set(expected)
    assert all(abs(drawn[k] / 20_000 - n / 252) < 0.015 for k, n in expected.items())
    assert hypergeometric(rng, 0, 5, 3) == 0 and hypergeometric(rng, 5, 0, 3) == 3
    huge = [hypergeometric(rng, 10**11, 3 * 10**11, 10**6) for _ in range(50)]
    assert all(abs(x - 250_000) < 3000 for x in huge)


def test_matrix_adds_up():
    matrix = communication_matrix([10, 0, 7, 300], 4, 1)
    assert [sum(line) for line in matrix] == [10, 0, 7, 300]
    assert sorted(map(sum, zip(*matrix))) == [79, 79, 79, 80]


def test_exact_sizes_and_gapless_slots(spark, monkeypatch):
    rows = [(i % 50 if i % 3 else None, "same", "en", None) for i in range(1003)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumnRenamed("lang", "slot")
    for part_rows in (10**6, 20):
        monkeypatch.setattr(shuffle_shards, "PART_ROWS", part_rows)
        got = shuffle_into_shards(docs, 8).collect()
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
        slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(8)}
        assert all(s == list(range(len(s))) for s in slots.values())
        assert {len(s) for s in slots.values()} == {125, 126}


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None)] * 3, SCHEMA)
    assert sorted(r.slot for r in shuffle_into_shards(docs, 10).collect()) == [0, 0, 0]
    assert shuffle_into_shards(docs.limit(0), 10).collect() == []


def test_places_are_uniform(spark):
    docs = spark.range(12).repartition(3)
    places = Counter((r.id, r.shard) for seed in range(30) for r in shuffle_into_shards(docs, 3, seed).collect())
    assert len(places) == 36 and max(places.values()) < 23
