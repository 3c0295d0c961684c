"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before it kept. Its result is written as
Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_filters import UNKNOWN, detect_language, learn_languages
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.phrase_index import TEXTS_AT_ONCE, drop_contaminated, rows_at_once
from tidemark.llm.prefix_bpe import Codec
from tidemark.llm.queries import vocabulary_path
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import fresh_path, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in no known language: null, empty and without letters.

    The result is written here already, since only a job that runs inside can limit how many
    texts a worker gets at a time."""
    known = docs.where(detect_language(docs, learn_languages(docs))["lang_pred"] != UNKNOWN)
    with rows_at_once(spark, TEXTS_AT_ONCE):
        return stored(known, "known-languages")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs, width=4, radius=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth of the words or more repeats benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), width=13)


def mask_people(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    return mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that a model trained on them would see.

    Of the other columns, doc_id, lang and source stay."""
    codec = Codec(spark, vocabulary_path())
    return (docs.select("doc_id", "lang", "source", codec.encode_and_decode("text").alias("of"))
            .select("doc_id", "lang", "source", F.col("of.ids").alias("token_ids"), F.size("of.ids").alias("n_tokens"), "of.decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_people),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; stage results go to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        result = stage(spark, docs, root)
        with rows_at_once(spark, TEXTS_AT_ONCE):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
