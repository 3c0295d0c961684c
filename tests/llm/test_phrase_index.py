import random
import re

from tests.llm.texts import SCHEMA, cut_otherwise, documents, in_files, words
from tidemark.llm import phrase_index
from tidemark.llm.phrase_index import build_index, contaminated, drop_contaminated, overlap, search

ITEM = "item_id string, text string"


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, width):
    tokens, hit, found = plain_words(text), set(), set()
    for item, phrase in items:
        own = plain_words(phrase)
        windows = [own[i:i + width] for i in range(max(1, len(own) - width + 1))] if own else []
        for window in windows:
            for i in range(len(tokens) - len(window) + 1):
                if tokens[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(tokens), len(hit), sorted(found)


def cases():
    rng = random.Random(4)
    items = [(f"b{i}", words(rng.randrange(5, 30), i, 30)) for i in range(12)]
    items += [("short", "W1, w2"), ("none", "--"), ("null", None), ("b0", items[0][1]), ("same", items[1][1])]
    texts = [None, "", "...", "w1 w2", "W1-w2 w1_w2", words(4000, 77, 30)]
    for i in range(40):
        passage = items[rng.randrange(12)][1]
        cut = rng.randrange(len(passage.split()))
        texts.append(f"{words(rng.randrange(60), i)} {' '.join(passage.split()[cut // 3:])}! {words(9, i)}")
    return texts + texts[8:12], items


def test_overlap_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 3000)
    texts, items = cases()
    docs = documents(spark, texts).withColumnRenamed("source", "key")
    bench = spark.createDataFrame(items, ITEM)
    expected = {i: plain_overlap(t, items, 8) for i, t in enumerate(texts)}
    for block in (10**6, 400):
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
        got = overlap(docs, bench, 8).collect()
        assert {r.key: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
        assert len(got) == len(texts)
    bad = {i for i, (n, hit, _) in expected.items() if hit and 20 * hit >= n}
    kept = drop_contaminated(docs, bench, 8)
    assert kept.columns == docs.columns and 0 < len(bad) < len(texts)
    assert {r.doc_id for r in kept.collect()} == set(expected) - bad


def test_proximity_matches(spark):
    docs = documents(spark, ["the red fox met a grey wolf", "wolf and a fox", "fox " + "x " * 9 + "wolf", "fox", "wolf"], 1)
    bench = spark.createDataFrame([("q", "fox wolf")], ITEM)
    found = search(build_index(docs), bench, width=2, reach=4)
    index = {(s.segment, i): k for s in build_index(docs).collect() for i, k in enumerate(s["keys"])}
    assert {(index[r.segment, r.text], r.exact) for r in found.collect()} == {(0, False), (1, False)}


def test_empty_tables_and_repeated_keys(spark):
    bench = spark.createDataFrame([("q", "one two")], ITEM)
    rows = [(None, "one two", None, None), (None, "one two", None, None), (5, "one", "en", "s"), (5, "two one two", "en", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = overlap(docs, bench, 2).withColumn("bad", contaminated()).collect()
    assert sorted((r.key or 0, r.n_words, r.n_hit, r.bad) for r in got) == [
        (0, 2, 2, True), (0, 2, 2, True), (5, 1, 0, False), (5, 3, 2, True)]
    assert overlap(docs.limit(0), bench).collect() == []
    assert {r.n_hit for r in overlap(docs, bench.limit(0)).collect()} == {0}


def test_same_rows_go_when_files_are_cut_otherwise(spark, tmp_dir):
    bench = spark.createDataFrame([("q", words(20, 1000))], ITEM)
    kept = drop_contaminated(in_files(spark, [words(20, i if i % 4 else 1000) for i in range(100)], tmp_dir), bench)
    with cut_otherwise(spark):
        assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(100) if i % 4]
