"""Token groups against a plain walk over the tokens of both libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_root
from tests.llm.texts import documents
from tidemark.llm import queries, token_alignment
from tidemark.llm.word_tokens import token_bytes


def plain_groups(a, b):
    """Groups of the tokens whose byte strings are ``a`` and ``b``, as lists of token numbers."""
    groups, i, j = [], 0, 0
    while i < len(a):
        start = i, j
        left, right = len(a[i]), len(b[j])
        i, j = i + 1, j + 1
        while left != right:
            if left < right:
                left, i = left + len(a[i]), i + 1
            else:
                right, j = right + len(b[j]), j + 1
        groups.append((range(start[0], i), range(start[1], j)))
    return groups


@pytest.mark.parametrize("seed", range(20))
def test_groups_of_random_cuts(seed):
    rng = random.Random(seed)
    size = rng.choice([1, 2, 40, 3000])
    a, b = (np.array(sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size) // rng.choice([1, 3, 30]))})) for _ in "ab")
    group_a, group_b = token_alignment.group_ends(a, b)
    cut = lambda ends: [b"x" * int(n) for n in np.diff([0, *ends])]
    for first, second in plain_groups(cut(a), cut(b)):
        assert {*group_a[first], *group_b[second]} == {first[-1]}


@pytest.fixture(scope="module")
def libraries():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    a = Tokenizer.from_file(queries.vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary_path("piece_bpe_32k.model"))


def plain(docs, libraries):
    """What the query returns for (doc_id, text) rows."""
    a, b = libraries
    rows, counts = [], Counter()
    spelled_b = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for doc_id, text in docs:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [token_bytes(a.id_to_token(i)) for i in ids_a], [spelled_b(i) for i in ids_b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        groups = [([ids_a[i] for i in first], [ids_b[j] for j in second]) for first, second in plain_groups(bytes_a, bytes_b)]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((doc_id, len(ids_a), len(ids_b), links, hashlib.sha256(written.encode()).hexdigest() if ids_a else ""))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return Counter((d, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha)
                   for d, n_a, n_b, links, sha in rows)


@pytest.mark.parametrize("limit", [0, 3_000_000])
def test_odd_texts(spark, libraries, tmp_dir, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", limit)
    monkeypatch.setattr(token_alignment, "CHARACTERS", 50)
    texts = [None, "", " ", "a", "a  b", "  two  spaces ", "tab\there\n\nlines\r\n", "<|endoftext|> <s> </s> <unk> <0x41>", "naïve café ﬁ ½", "漢字かな 🙂🙂",
             "é   ▁ x", "don't won't", "1234567 3.14", " " * 3000 + "x", "same words same words"] * 2 + ["\x00\x01", "word " * 4000]
    documents(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    got = queries.aligned_documents(spark, tmp_dir).collect()
    assert Counter(map(tuple, got)) == plain(enumerate(texts), libraries)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_documents(spark, libraries, scale):
    root = data_root(scale)
    docs = [(d.doc_id, d.text) for d in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert Counter(map(tuple, queries.aligned_documents(spark, root).collect())) == plain(docs, libraries)


def test_empty(spark, libraries, tmp_dir):
    documents(spark, []).write.parquet(f"{tmp_dir}/documents.parquet")
    assert queries.aligned_documents(spark, tmp_dir).collect() == []
