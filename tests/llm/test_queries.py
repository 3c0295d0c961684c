"""The queries over sample tables, against plain computations of what they return."""

import hashlib
import os
import zlib
from collections import Counter

import pytest

from tests.conftest import data_root
from tests.llm.test_repeated_passages import plain
from tidemark.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    root = data_root(request.param)
    return root, spark.read.parquet(f"{root}/documents.parquet").collect()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeats(spark, tables):
    root, docs = tables
    expected = Counter((d.doc_id, len((d.text or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
                       for d, (kept, spans) in zip(docs, plain([d.text for d in docs], 200)))
    assert Counter(map(tuple, queries.document_repeats(spark, root).collect())) == expected


def test_shards(spark, tables, monkeypatch):
    root, docs = tables
    sharded = []
    shuffle = queries.shuffle_shards.shuffle_into_shards
    monkeypatch.setattr(queries.shuffle_shards, "shuffle_into_shards", lambda *a: sharded.append(shuffle(*a)) or sharded[0])
    got = queries.document_shards(spark, root).collect()
    expected = Counter((d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    # The shards hold the documents themselves, not only what sums them up.
    assert Counter(map(tuple, sharded[0].select(*docs[0].__fields__).collect())) == Counter(map(tuple, docs))


@pytest.mark.parametrize("name", ["document_near_duplicates", "document_languages", "document_quality", "document_model_scores",
                                  "document_benchmark_overlap", "document_tokens"])
def test_one_row_for_each_document(spark, tables, name):
    if name == "document_tokens" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    root, docs = tables
    got = getattr(queries, name)(spark, root).collect()
    assert Counter(r.doc_id for r in got) == Counter(d.doc_id for d in docs)
