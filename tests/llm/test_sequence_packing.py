"""Packing of token pieces: exact ids, whole documents, gapless sequences and few of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_root
from tidemark.llm import queries, word_tokens
from tidemark.llm.linear_grouping import SMALL, Plan, best_plan, configurations
from tidemark.llm.queries import vocabulary_path
from tidemark.llm.sequence_packing import Vocabulary, _cutter, pack_pieces, pack_texts, token_pieces

needs_files = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")


def fewest_by_first_fit(lengths, room):
    """Bins that first fit needs, longest pieces first."""
    free = []
    for n in sorted(lengths, reverse=True):
        k = next((k for k, r in enumerate(free) if r >= n), None)
        if k is None:
            free.append(room - n)
        else:
            free[k] -= n
    return len(free)


@pytest.mark.parametrize("seed", range(8))
def test_plans_hold_all_pieces(seed):
    rng = random.Random(seed)
    room = rng.choice([10, 64, 200])
    low, high = sorted(rng.choices(range(1, room + 1), k=2))
    lengths = [rng.randint(low, high) for _ in range(rng.choice([1, 30, 900]))]
    counts = np.bincount(lengths, minlength=room + 1)
    for small in SMALL:
        plan, used, numbers = Plan(counts, room, small), defaultdict(list), defaultdict(list)
        for length, first, n, start, each, offset in plan.places:
            numbers[length] += range(first, first + n)
            for i in range(n):
                used[start + i // each].append((offset + i % each * length, length))
        assert {n: sorted(x) for n, x in numbers.items()} == {n: list(range(c)) for n, c in enumerate(counts) if c}
        assert sorted(used) == list(range(plan.bins))
        for places in used.values():
            places.sort()
            assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
            assert sum(n for _, n in places) <= room
    assert best_plan(counts, room).bins <= 1.02 * fewest_by_first_fit(lengths, room) + 1


def test_configurations_need_no_more_than_the_best_bins():
    # 100 pieces of each size fit into 100 bins without a gap: 6 + 4 and 7 + 3.
    found = configurations(np.array([7, 6, 4, 3]), np.array([100.0] * 4), 10)
    assert sum(n for n, _ in found) <= 200
    assert (sum(n * pattern for n, pattern in found) <= 100).all()
    assert sum(n * pattern.sum() for n, pattern in found) >= 392


@needs_files
def test_ids_are_those_of_the_library():
    with open(queries.vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), word_tokens.WordTokens(definition)
    rng = random.Random(1)
    tokens = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii()]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) + rng.choice(["", "'s", "!", " ", "\n"]) for _ in range(20_000)]
    texts += ["".join(rng.choices("aabcdeéñ İıſẞΣς漢字́\x01\x1c  \t\n'sS1٣<|>", k=40)) for _ in range(3_000)]
    texts += ["", None, "a<|endoftext|>b <|startoftext|>", "x" * 5_000, "É" * 3000, "\x00 \x01 \xa0a\x85b"]
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for k in range(0, len(texts), 5_000):
        for text, ids, right in zip(texts[k:], encoder.encode(texts[k:k + 5_000]), expected[k:]):
            assert ids.tolist() == right.ids, text


@needs_files
def test_white_space_of_all_kinds_ends_words():
    with open(queries.vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), word_tokens.WordTokens(definition)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab's1.é\u0301漢 \t\n\v\f\r\x1c\x1f\x85\xa0\u2003\u2028", k=30)) for _ in range(3_000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_texts_of_many_batches_are_encoded_together():
    calls = []

    class Letters:
        """One id for each letter."""

        def encode(self, texts):
            calls.append(len(texts))
            return [np.frombuffer((t or "").encode(), np.uint8).astype(np.int32) for t in texts.to_pylist()]

        def encoder(self):
            return self

    texts = ["a" * (k % 7) if k % 5 else None for k in range(600)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(texts)], ["doc_id", "text"])
    found = pa.Table.from_batches(_cutter(Letters(), 4, 0)(rows.slice(k, 20) for k in range(0, 600, 20))).to_pylist()
    assert calls == [600]
    ids = [[*(t or "").encode(), 0] for t in texts]
    assert [tuple(r.values()) for r in found] == [
        (k, n // 4, n, len(x[n:n + 4]), x[n:n + 4]) for k, x in enumerate(ids) for n in range(0, len(x), 4)]


def packed(rows, room):
    """Rows by sequence, after a check that each is filled gaplessly up to ``room`` at most."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= room
    return sequences


@needs_files
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_documents(spark, scale):
    root = data_root(scale)
    library = Tokenizer.from_file(queries.vocabulary_path())
    expected = []
    for doc in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        expected += [(doc.doc_id, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(np.array(ids[k:k + 2048], "<u4").tobytes()))
                     for k in range(0, len(ids), 2048)]
    rows = queries.packed_documents(spark, root).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r[:5]) for r in rows), key=key) == sorted(expected, key=key)
    sequences = packed(rows, 2048)
    assert len(sequences) <= 1.01 * sum(r[3] for r in expected) / 2048 + 1


def test_other_columns_and_repeated_rows(spark):
    rows = [(5, "a", 1.5, 7)] * 40 + [(3, None, None, 8)] * 40 + [(8, "b", 0.0, 9)] * 3
    pieces = spark.createDataFrame(rows, "length long, note string, offset double, part int").repartition(5)
    got = pack_pieces(pieces, 8).collect()
    assert sorted((r.length, r.note or "", r.part) for r in got) == sorted((n, t or "", p) for n, t, _, p in rows)
    assert len(packed(got, 8)) == 43


def test_empty(spark):
    assert pack_pieces(spark.createDataFrame([], "length long"), 8).collect() == []


def test_packed_texts_are_the_packed_pieces(spark):
    docs = spark.createDataFrame([(k, "one two three " * k if k else None) for k in range(12)], "doc_id long, text string")
    vocabulary = Vocabulary.read(spark, vocabulary_path())
    found = pack_texts(docs, vocabulary, room=8, end=0)
    pieces = token_pieces(docs, vocabulary, room=8, end=0)
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(tuple(r) for r in pieces.collect())
    assert found.select("sequence_id").distinct().count() == pack_pieces(pieces, 8).select("sequence_id").distinct().count()
