"""Pack token sequences of all documents into as few training sequences as possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.linear_grouping import best_plan
from tidemark.llm.word_tokens import WordTokens
from tidemark.session import broadcast_if_small, materialize, stored

# Bytes of text that a task encodes together: the more, the fewer words are encoded again.
TOGETHER = 8 << 20
# Texts that are added to these, and whose pieces are handed on, at a time.
ROWS = 256
# Pieces of one length are numbered below this.
MOST = 1 << 48


@dataclass
class Vocabulary:
    """A tokenizer definition, sent to the workers once. A worker keeps its encoder from task to task."""

    kept: object

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast({"definition": file.read()}))

    def encoder(self) -> WordTokens:
        kept = self.kept.value
        if "encoder" not in kept:
            kept["encoder"] = WordTokens(kept["definition"])
        return kept["encoder"]


Batches = Iterator[pa.RecordBatch]
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def _together(batches: Batches) -> Batches:
    """The rows of ``batches`` in batches of about ``TOGETHER`` bytes; only a few rows with long texts exceed it."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            part = batch.slice(k, ROWS)
            if held and size + part.nbytes > TOGETHER:
                whole, size = pa.concat_batches(held), 0
                held.clear()  # not kept beside the whole while that is encoded
                yield whole
            held.append(part)
            size += part.nbytes
    if held:
        yield pa.concat_batches(held)


def _cutter(vocabulary: Vocabulary, room: int, end: int) -> Callable[[Batches], Batches]:
    def cut(batches: Batches) -> Batches:
        encoder, stop = vocabulary.encoder(), np.array([end], np.int32)
        for batch in _together(batches):
            encoded = encoder.encode(batch["text"])
            for k in range(0, batch.num_rows, ROWS):
                found = encoded[k:k + ROWS]
                sizes = np.array([len(ids) + 1 for ids in found])
                pieces = -(-sizes // room)
                of = np.repeat(np.arange(len(found)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(room, sizes[of] - piece * room)
                ids = np.concatenate([x for text in found for x in (text, stop)])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(k + of)), pa.array(piece, pa.int32()), pa.array(piece * room, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return cut


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, room: int, end: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each text, followed by ``end``.

    Documents of more than ``room`` ids are cut into pieces of ``room``, the last of which may be
    shorter; all others are one piece. A null text is empty and has the end id alone.
    """
    return _texts(docs).mapInArrow(_cutter(vocabulary, room, end), PIECES)


def _numbering(room: int) -> Callable[[Batches], Batches]:
    """Adds the task that writes each piece and the piece's number among that task's pieces of equal length."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=room + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - (np.cumsum(counts) - counts)[lengths[order]] + seen[lengths[order]]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), task), pa.int32()), pa.array(nth)],
                                             [*batch.schema.names, "__task", "__nth"])

    return number


def _place(places: list[tuple[int, ...]], length: str, number: str) -> Column:
    """(sequence_id, offset) of a piece by its length and number, from the rows of a plan."""
    length_, first, _, bins, each, offset = np.array(sorted(places), np.int64).reshape(-1, 6).T
    keys = length_ * MOST + first

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, size = (x.to_numpy(zero_copy_only=False) for x in (numbers, lengths))
        row = np.searchsorted(keys, size * MOST + n, side="right") - 1
        bin_, nth = np.divmod(n - first[row], each[row])
        return pa.StructArray.from_arrays([pa.array(bins[row] + bin_), pa.array(offset[row] + nth * size)], ["sequence_id", "offset"])

    return place(length, number)


def pack_pieces(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes in sequences of ``room`` tokens.

    ``length`` (long, from 1 to ``room``) is the only column that matters. Sequences are filled
    gaplessly from 0. The driver plans with the number of pieces of each length alone. Pieces
    are written once, numbered by task and length; what a task's pieces of a length begin at in
    the whole table is joined to them. Columns named sequence_id or offset are replaced; an
    empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _packed(stored(pieces.mapInArrow(_numbering(room), f"{columns}, __task int, __nth long"), "pieces"), room)


def pack_texts(docs: DataFrame, vocabulary: Vocabulary, room: int, end: int) -> DataFrame:
    """The ``token_pieces`` of ``docs``, packed as by ``pack_pieces``.

    One worker cuts and numbers the pieces of a task; a second one would need its own memory."""
    cut, number = _cutter(vocabulary, room, end), _numbering(room)
    return _packed(stored(_texts(docs).mapInArrow(lambda batches: number(cut(batches)), f"{PIECES}, __task int, __nth long"), "pieces"), room)


def _packed(rows: DataFrame, room: int) -> DataFrame:
    """Stored pieces with their places instead of their numbers."""
    columns = [c for c in rows.columns if c not in ("__task", "__nth")]
    counts = materialize(rows.groupBy("__task", "length").count())
    histogram = np.zeros(room + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # at most ``room`` rows
        histogram[length] = n
    plan = best_plan(histogram, room)
    before = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    found = rows.join(broadcast_if_small(starts), ["__task", "length"]).withColumn("__number", F.col("__first") + F.col("__nth"))
    if not plan.places:
        return found.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    found = found.withColumn("__place", _place(plan.places, "length", "__number"))
    return found.select(*columns, "__place.sequence_id", "__place.offset")
