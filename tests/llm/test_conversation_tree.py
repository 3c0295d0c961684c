"""The prefix tree of conversations against one built turn by turn in plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tidemark.llm import conversation_tree, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows):
    """Nodes of the tree over (conv_id, turn, role, text) rows."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        whole = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].add(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def built(spark, rows):
    turns = conversation_tree.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    tree = conversation_tree.conversation_tree(conversation_tree.with_shared_starts(turns))
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


def test_odd_conversations(spark):
    # Made-up turns: nulls, ties, repeated rows, a missing first conversation, and copies.
    rows = [(c, t, "user" if t % 2 else None, f"t{t if t < 3 else t * (c % 3)}é") for c in range(3, 40) for t in range(c % 11)]
    rows += [(50, None, "user", None), (50, None, "user", "a"), (50, 1, "u", "ser"), (50, 1, "us", "er"), (50, 1, "us", "er"), (None, 1, "x", "y")]
    assert built(spark, rows) == plain(rows)


def test_long_conversations_in_slices(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SLICE", 7)
    monkeypatch.setattr(conversation_tree, "ID_RANGE", 3)
    rows = [(c, t, "user", "same" if t < 30 else f"own {c % 4}") for c in range(20) for t in range(60)]
    assert built(spark, rows) == plain(rows)


def test_empty(spark):
    assert built(spark, []) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_tables(spark, scale):
    root = data_root(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in queries.shared_conversation_starts(spark, root).collect())
    assert got == plain(rows)
