"""Queries over the text and embedding tables under a folder.

Each takes a session and the folder that holds the tables as Parquet, applies one operator to
a whole table and returns one row per row of it, with texts and lists summed up by digests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm import phrase_index, shuffle_shards, simhash
from tidemark.llm.bloom_model import fit_bloom_model, score_texts, word_counts
from tidemark.llm.conversation_tree import conversation_tree, numbered_turns, with_shared_starts
from tidemark.llm.language_filters import detect_language, learn_languages
from tidemark.llm.line_field import learn_quality, text_quality
from tidemark.llm.metric_join import embedding_near_duplicates
from tidemark.llm.personal_data import BASE, fit_spans, listed, personal_spans
from tidemark.llm.prefix_bpe import Codec
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.sequence_packing import Vocabulary, pack_texts
from tidemark.llm.token_alignment import Tokenizers, align_tokens, count_links
from tidemark.session import materialize, stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int = 0) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False)).alias("held_out")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR; by default the one that encoding uses."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_near_duplicates(_table(spark, root, "embeddings"), least=0.9)


def document_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth is held out from learning."""
    docs = _table(spark, root, "documents")
    learned = docs.where(_fold(10) != 0)
    counts = materialize(word_counts(learned))
    model = fit_bloom_model(learned, counts)
    held_out = docs.select(F.struct("doc_id", _held_out(10)).alias("of"), "text")
    return score_texts(held_out, model, key="of").select(
        "of.*", "n_tokens", "n_known", F.lit(model.total).alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels; a quarter is held out."""
    docs = _table(spark, root, "documents")
    field = learn_quality(docs, _table(spark, root, "labels").where(_fold(4) != 2))
    scored = docs.select("doc_id", _held_out(4, 2), text_quality("text", field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", personal_spans("text", fit_spans(docs)).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    ranks = F.transform("found", lambda s: s["rank"])
    counts = [F.size(F.array_remove(ranks, k)) for k in range(len(BASE))]
    counts = [(F.size(ranks) - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, BASE)]
    return found.select("doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    codec = Codec(spark, vocabulary_path())
    docs = _table(spark, root, "documents").select("doc_id", codec.encode_and_decode("text").alias("of"))
    found = docs.select("doc_id", F.size("of.ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("of.ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        _sha256(F.col("of.decoded")).alias("decoded_sha256"))
    with phrase_index.rows_at_once(spark, phrase_index.TEXTS_AT_ONCE):
        return stored(found, "token-digests")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200 bytes or more that occur elsewhere too."""
    found = remove_repeated_passages(_table(spark, root, "documents"), width=200)
    n_bytes = F.octet_length(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    docs = _table(spark, root, "documents")
    model = learn_languages(docs.where(_fold(5) != 0))
    return docs.select("doc_id", _held_out(5), detect_language(docs, model).alias("found")).select("doc_id", "held_out", "found.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.simhash_near_duplicates(_table(spark, root, "documents"), width=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt at random into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_shards.shuffle_into_shards(_table(spark, root, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat 13 consecutive words of a benchmark item."""
    found = phrase_index.overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=13, reach=20)
    return found.select(F.col("key").alias("doc_id"), "n_words", F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), phrase_index.contaminated().alias("contaminated"),
                        F.size("near").cast("long").alias("n_near_items"))


def shared_conversation_starts(spark: SparkSession, root: str) -> DataFrame:
    """Prefix tree of all conversations, each rebuilt on the first turns of its family's first one."""
    return conversation_tree(with_shared_starts(numbered_turns(_table(spark, root, "conversations"))))


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian 32-bit integers."""
    values, ends = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(), "<i4").tobytes()), (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.int64())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token pieces of all documents in training sequences of 2048 tokens."""
    vocabulary = Vocabulary.read(spark, vocabulary_path())
    with phrase_index.rows_at_once(spark, phrase_index.TEXTS_AT_ONCE):
        packed = pack_texts(_table(spark, root, "documents"), vocabulary, room=2048, end=0)
    return packed.select(
        "doc_id", "piece", "start", "length", _ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token groups that a byte-level and a piece vocabulary share in every document, and how usual their links are."""
    tokenizers = Tokenizers.read(spark, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = count_links(align_tokens(_table(spark, root, "documents"), tokenizers).withColumn("groups_sha256", groups).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
