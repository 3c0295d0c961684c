"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends, a group ends: the
smallest stretches that both spell with whole tokens. Every token points to the token that
overlaps it and reaches farthest to the right. Replacing each pointer by its target's pointer
doubles the distance covered, until all tokens of a group point to the group's last one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.word_tokens import token_bytes
from tidemark.session import broadcast_if_small, materialize, stored

# Characters of text, or at least one text, that a task aligns at a time.
CHARACTERS = 1 << 20
# Id pairs that a join broadcasts, if there are no more.
BROADCAST_PAIRS = 3_000_000
# How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space this long goes to the tokenizers library; the splitting pattern above would recurse too deeply.
LONG_SPACE = " " * 1000


class Spelling:
    """The bytes of each token id, to spell many ids at once."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def spell(self, ids: np.ndarray) -> memoryview:
        """The joined bytes of ``ids``."""
        found = self.tokens.take(pa.array(ids))
        return memoryview(found.buffers()[2] or b"").cast("B")[:int(self.sizes[ids].sum())]


class ByteLevel:
    """A byte-level tokenizer (the text of its JSON file), with special tokens read as plain text."""

    def __init__(self, definition: str):
        vocabulary = json.loads(definition)["model"]["vocab"]
        special = {t["id"] for t in json.loads(definition).get("added_tokens", ())}
        ranks = {token_bytes(t): i for t, i in vocabulary.items() if i not in special}
        self.merger = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = True
        by_id = {i: t for t, i in ranks.items()}
        self.spelling = Spelling([by_id.get(i, b"") for i in range(max(by_id) + 1)])

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE in text:
            return self.library.encode(text, add_special_tokens=False).ids
        return self.merger.encode_ordinary(text)


class Pieces:
    """A sentencepiece model (the bytes of its file), which puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelling = Spelling([self._spelled(i) for i in range(self.model.get_piece_size())])

    def _spelled(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, for tokens that end at the increasing offsets ``a`` and ``b``.

    Both must cut the same bytes. A group is named by the number of its last token in ``a``.
    """
    # Tokens of b are numbered after those of a. The token of the other kind that holds a
    # token's last byte overlaps it and reaches at least as far.
    over_a, over_b = np.searchsorted(b, a), np.searchsorted(a, b)
    target = np.concatenate([np.where(b[over_a] > a, over_a + len(a), np.arange(len(a))), over_b])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target[:len(a)], target[len(a):]
        target = farther


@dataclass
class Tokenizers:
    """The two tokenizer files, sent to the workers once. A worker keeps what it builds from them."""

    kept: object

    @classmethod
    def read(cls, spark: SparkSession, byte_level: str, pieces: str) -> Tokenizers:
        with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
            return cls(spark.sparkContext.broadcast({"files": (first.read(), second.read())}))

    def aligner(self) -> Aligner:
        kept = self.kept.value
        if "aligner" not in kept:
            kept["aligner"] = Aligner(ByteLevel(kept["files"][0]), Pieces(kept["files"][1]))
        return kept["aligner"]


class Aligner:
    """Aligns the tokens of lists of texts."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        decimal = lambda n, marks: pa.array([f"{i}{m}" for m in marks for i in range(n)], pa.large_string())
        # Each id as it is written within a group, and as the last of its kind there.
        self.n_a, self.n_b = len(a.spelling.sizes), len(b.spelling.sizes)
        self.written = pa.concat_arrays([decimal(self.n_a, ",|"), decimal(self.n_b, ",;")])

    def _tokens(self, texts: list[str]) -> tuple[list, list]:
        """Ids by both tokenizers; none where a tokenizer changes the text."""
        a = [np.array(self.a.encode(" " + t) if t else [], np.int64) for t in texts]
        b = [np.array(ids if t else [], np.int64) for t, ids in zip(texts, self.b.encode(texts))]
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if text and not (self.a.spelling.spell(a[k]) == whole and self.b.spelling.spell(b[k]) == whole):
                a[k] = b[k] = np.zeros(0, np.int64)
        return a, b

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns n_a, n_b, groups (as text), and the ids a and b of the linked tokens."""
        a, b = self._tokens(texts)
        n_a, n_b = (np.array([len(ids) for ids in kind], np.int64) for kind in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = self.a.spelling.sizes[a].cumsum(), self.b.spelling.sizes[b].cumsum()
        group_a, group_b = group_ends(end_a, end_b) if len(a) else (a, b)
        last_a = group_a == np.arange(len(a))
        last_b = np.append(group_b[1:] != group_b[:-1], True) if len(b) else b.astype(bool)
        # In writing, a group's tokens of a come first: each token moves up by those of the other
        # kind in earlier groups, and for b also in its own.
        nth_a, nth_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[nth_a]] = a + last_a * self.n_a
        written[np.arange(len(b)) + np.flatnonzero(last_a)[nth_b] + 1] = b + last_b * self.n_b + 2 * self.n_a
        found = self.written.take(pa.array(written))
        ends = np.frombuffer(found.buffers()[1], np.int64)[np.cumsum([0, *(n_a + n_b)])]
        data = memoryview(found.buffers()[2] or b"")
        groups = [str(data[s:max(s, e - 1)], "ascii") for s, e in zip(ends.tolist(), ends[1:].tolist())]
        of = np.repeat(np.arange(len(texts)), n_a)[last_a]
        starts = pa.array(np.append(0, np.bincount(of, minlength=len(texts)).cumsum()), pa.int32())
        linked = [pa.ListArray.from_arrays(starts, pa.array(ids, pa.int32())) for ids in (a[last_a], b[last_b])]
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "groups": pa.array(groups, pa.string()), "a": linked[0], "b": linked[1]}


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(doc_id, n_a, n_b, groups, a, b): how two tokenizers cut each text of ``docs``.

    ``groups`` lists the ids of each group, those of the first tokenizer before those of the
    second: ``a1,a2|b1;a3|b2,b3``. ``a`` and ``b`` hold the ids of the tokens that end each group,
    which are linked. A null or empty text, and one that a tokenizer does not keep byte for byte,
    has no tokens.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tokenizers.aligner()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // CHARACTERS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    found = aligner.align([texts[k] for k in part])
                    yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(int(part[0]), len(part)), **found})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, groups string, a array<int>, b array<int>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with sums over its links, in place of the columns ``a`` and ``b``.

    A pair of ids counts as often as it is linked in all rows. ``n_links`` is the number of a
    row's links, ``n_best`` how many of them are the most frequent of their id in ``b`` (ties
    included), and ``count_sum`` the sum of their counts. Repeated rows stay rows of their own.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned")
    links = rows.select(*rows.drop("a", "b").columns, F.explode_outer(F.arrays_zip("a", "b")).alias("__link"))
    links = links.select(*rows.drop("a", "b").columns, "__link.a", "__link.b")
    pairs = materialize(links.where("a is not null").groupBy("a", "b").agg(F.count("*").alias("__count")))
    best = pairs.groupBy("b").agg(F.max("__count").alias("__best"))  # one row per id of a vocabulary
    pairs = pairs.join(F.broadcast(best), "b").select("a", "b", "__count", (F.col("__count") == F.col("__best")).cast("int").alias("__best"))
    return (links.join(broadcast_if_small(pairs, BROADCAST_PAIRS), ["a", "b"], "left").groupBy(*rows.drop("a", "b").columns)
            .agg(F.count("a").alias("n_links"), F.coalesce(F.sum("__best"), F.lit(0)).alias("n_best"),
                 F.coalesce(F.sum("__count"), F.lit(0)).alias("count_sum")).drop("__row"))
