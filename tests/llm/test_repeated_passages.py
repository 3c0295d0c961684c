import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import documents, words
from tidemark.llm import repeated_passages
from tidemark.llm.repeated_passages import remove_repeated_passages, suffix_order
from tidemark.session import fresh_path


def plain(texts, width):
    """Removed spans of each text, by a count of all passages."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + width] for b in bodies for i in range(len(b) - width + 1))
    out = []
    for body in bodies:
        spans = []
        for i in range(len(body) - width + 1):
            if seen[body[i:i + width]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + width
                else:
                    spans.append([i, i + width])
        out.append((b"".join(body[a:b] for a, b in zip([0] + [e for _, e in spans], [s for s, _ in spans] + [len(body)])),
                    [tuple(s) for s in spans]))
    return out


def removed(df):
    return [(bytes(r.kept), [tuple(s) for s in r.removed]) for r in df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghijklmnop\x00é"])
def test_suffixes_are_in_order(letters):
    rng = random.Random(len(letters))
    for n in [*range(12)] * 20 + [300, 1000]:
        text = "".join(rng.choices(letters, k=n)).encode()
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])
    block = "".join(rng.choices(letters, k=40)).encode()
    assert suffix_order(block * 9) == sorted(range(len(block * 9)), key=lambda i: (block * 9)[i:])


def corpus():
    """Copies, edited copies, a common line in many places, periodic texts and odd rows."""
    line = words(30, 1)
    base = words(300, 2)
    edited = [base[:k] + "#" + base[k + 1:] for k in range(50, 1000, 90)]
    common = [words(20, 10 + k) + line + words(25, 90 + k) for k in range(40)]
    near_width = [words(9, 200 + k) + line[:n] + words(9, 300 + k) for k, n in enumerate([99, 100, 101, 100, 99])]
    return [base, base, *edited, *common, *near_width, "x" * 3000, "ab" * 700 + "c", "é" * 90 + words(50, 5) + "é" * 60,
            None, "", "short", "short", words(4000, 7, 10**6), line * 3]


@pytest.mark.parametrize("cell_bytes", [1 << 18, 2000])
def test_equals_a_count_of_all_passages(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(repeated_passages, "CELL_BYTES", cell_bytes)
    monkeypatch.setattr(repeated_passages, "BLOCK_STARTS", 1 << 12)
    texts = corpus()
    docs = documents(spark, texts).withColumnRenamed("lang", "kept").withColumnRenamed("source", "key")
    assert removed(remove_repeated_passages(docs, 100)) == plain(texts, 100)


def test_no_rows_and_no_texts(spark):
    docs = documents(spark, [None, "", "a"])
    assert removed(remove_repeated_passages(docs)) == [(b"", []), (b"", []), (b"a", [])]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_texts_without_shared_passages_are_told_apart():
    rng = random.Random(8)
    for _ in range(300):
        passage = bytes(rng.choices(b"ab", k=rng.randrange(12, 30)))
        texts = [bytes(rng.choices(b"abcd", k=rng.randrange(9))) + passage[rng.randrange(9):] + bytes(rng.choices(b"abcd", k=rng.randrange(30)))
                 for _ in range(rng.randrange(1, 5))]
        whole = repeated_passages.SEPARATOR.join(texts)
        starts = repeated_passages.shared_starts(whole, 12)
        windows = [whole[i:i + 12] for i in range(len(whole) - 11)]
        assert starts.tolist() == [i for i, w in enumerate(windows) if windows.count(w) > 1 and repeated_passages.SEPARATOR not in w]
        bases = np.cumsum([0] + [len(t) + 1 for t in texts])
        sharing = set(np.searchsorted(bases, starts, side="right") - 1)
        assert sharing <= {k for k, may in enumerate(repeated_passages.may_share(texts, 12)) if may}


def test_texts_in_between_are_stored_in_little_room(spark):
    docs = documents(spark, [words(2000, k) for k in range(4)])
    docs.write.parquet(path := fresh_path(spark, "t"))
    size = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    assert size(repeated_passages._stored(docs)) < 0.9 * size(spark.read.parquet(path))


def test_pieces_with_nothing_to_compare_are_not_stored(spark, monkeypatch):
    kept, store = [], repeated_passages._stored
    monkeypatch.setattr(repeated_passages, "_stored", lambda df: kept.append(store(df)) or kept[-1])
    remove_repeated_passages(documents(spark, [words(500, k, 10**6) for k in range(4)]), 100)
    assert [df.count() > 0 for df in kept] == [True, True, False, False]
