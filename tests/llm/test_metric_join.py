import math

import numpy as np
import pytest

from tests.llm.test_simhash import groups
from tidemark.llm import metric_join
from tidemark.llm.metric_join import embedding_near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, least=0.9):
    """Link counts and groups from all pairs."""
    def sound(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def cosine(a, b):
        a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
        return a @ b / math.sqrt((a @ a) * (b @ b))
    pairs = [(i, j) for i, v in rows for j, w in rows if i < j and sound(v) and sound(w) and len(v) == len(w) and cosine(v, w) >= least]
    count = {i: sum(i in p for p in pairs) for i, _ in rows}
    return count, groups(pairs, count)


@pytest.mark.parametrize("block, cell", [(4096, 8192), (16, 40)])
def test_links_against_all_pairs(spark, monkeypatch, block, cell):
    monkeypatch.setattr(metric_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(metric_join, "CELL_ROWS", cell)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 6))
    vectors = [(centres[rng.integers(40)] + rng.normal(size=6) * 0.3).tolist() for _ in range(260)]
    vectors += [vectors[0]] * 9 + [[x * 5 for x in vectors[1]]]
    vectors += [None, [], [0.0] * 6, [None, *[1.0] * 5], [math.nan] * 6, [math.inf, *[1.0] * 5], [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))
    count, group = plain(rows)
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).withColumnRenamed("label", "cell")
    got = embedding_near_duplicates(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], group[i], group[i] == i) for i in count}
    assert len(got) == len(rows)


def test_repeated_keys_nulls_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], None), (4, [1.0, 0.1], 1), (4, [1.0, 0.1], 1), (5, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in embedding_near_duplicates(frame).collect())
    assert got == [(0, 2, 4), (4, 2, 4), (4, 2, 4), (5, 0, 5)]
    assert embedding_near_duplicates(frame.limit(0)).collect() == []
    assert [r.kept for r in embedding_near_duplicates(frame.where("vec_id = 5")).collect()] == [True]


def test_close_calls_and_rows_without_links_in_one_task(spark):
    """Cosines within 1e-6 of the limit are decided exactly, between many rows that link with nothing."""
    def turned(k, angle):
        return [math.cos(angle) if i == k else math.sin(angle) if i == k + 1 else 0.0 for i in range(12)]
    vectors = [turned(k, 0.0) for k in range(0, 12, 2)]
    vectors += [turned(k, math.acos(0.9) + d) for k, d in zip(range(0, 12, 2), [-1e-6, 1e-6, -2e-7, 2e-7, -0.1, 0.1])]
    vectors += [[-x for x in v] for v in vectors[:6]] * 50
    rows = list(enumerate(vectors))
    count, group = plain(rows)
    assert [count[i] for i in range(6)] == [1, 0, 1, 0, 1, 0]
    got = embedding_near_duplicates(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (count[i], group[i]) for i in count}


def test_signed_zeros_and_groups_without_keys(spark):
    """Vectors that differ in the sign of a zero are copies; a group whose keys are all null stays without one."""
    vectors = [(7, [0.0, 1.0]), (3, [-0.0, 1.0]), (None, [1.0, 0.0]), (None, [1.0, 0.1]), (9, [-1.0, 0.0]), (9, [-1.0, -0.1])]
    found = embedding_near_duplicates(spark.createDataFrame([(i, v, 0) for i, v in vectors], SCHEMA))
    got = sorted(found.collect(), key=lambda r: r.vec_id or 0)
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in got] == [
        (None, 1, None, True), (None, 1, None, True), (3, 1, 3, True), (7, 1, 3, False), (9, 1, 9, True), (9, 1, 9, True)]


def test_last_join_sorts_by_a_hash_before_whole_vectors(spark):
    frame = spark.createDataFrame([(i, [1.0, i / 9], 0) for i in range(9)], SCHEMA)
    plan = embedding_near_duplicates(frame)._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert join.index("hash#") < join.index("vector#")
