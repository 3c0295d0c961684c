"""The stages of the corpus pipeline, one after the other, on documents made up for the test."""

import os

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, words

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
COLUMNS = SCHEMA + ", __found string, n_chars long"


def run(spark, folder, rows, items):
    spark.createDataFrame([(*r, "kept", 1) for r in rows], COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_removes_its_share(spark, tmp_dir):
    passage = words(40, 900)
    clean = [f"{words(60, i)} letters of document number {i}" for i in range(30)]
    texts = clean + [None, "", "12 34 ...", clean[3], clean[3], passage + " " + words(5, 1), f"{words(50, 77)} write to jo.doe@example.org"]
    rows = [(i, t, None if i % 7 == 0 else "en", None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in run(spark, tmp_dir, rows, [("b1", passage), ("b2", None)])}
    # Gone: texts without letters (30 to 32), copies (33, 34) and the benchmark's passage (35).
    assert sorted(got) == [*range(30), 36]
    assert "example" not in got[36].decoded and all(r.n_tokens == len(r.token_ids) > 0 for r in got.values())
    assert got[5].decoded.replace("</w>", "").replace(" ", "") == clean[5].replace(" ", "")


def test_stages_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "s", "kept", 10)], COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, "").collect() == docs.collect(), name


def test_empty_tables(spark, tmp_dir):
    assert run(spark, tmp_dir, [], []) == []


def test_token_ids_are_written_once(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: pytest.fail(f"{name} is a second copy"))
    docs = spark.createDataFrame([(1, "some words", "en", "s", "kept", 10)], COLUMNS)
    assert corpus_pipeline.encode_texts(spark, docs, "").first().n_tokens > 0
