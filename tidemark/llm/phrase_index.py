"""Positional inverted index of a corpus, searched for phrases of a benchmark.

The index is split by documents: a segment holds the postings of every word of some
thousand texts, and answers for them alone. A phrase is looked up from its rarest word: its
postings, moved back by the word's place in the phrase, are the possible starts, and the
posting lists of the other words, rarest first, leave the true ones.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small, fresh_path, stored

# Bytes of text in an index segment (one text at least), and of phrases searched at a time.
SEGMENT_BYTES = 2_000_000
BLOCK_BYTES = 1_000_000
# Words hold digits, letters and all other characters beyond ASCII; A-Z is lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

_SEGMENT = "keys array<{key}>, lengths array<int>, words binary, counts binary, places binary"
_MATCH = "segment long, text int, item_id string, first int, past int, exact boolean"


# Texts, and index segments, that pass to Python at a time; a segment takes several MB.
TEXTS_AT_ONCE, SEGMENTS_AT_ONCE = 500, 2


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand ``rows`` rows at a time to Python."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text (null: none) in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class _Segment:
    """Postings of some texts, gathered text by text. Of a text only the numbers of its words are kept."""

    def __init__(self):
        self.keys, self.texts, self.size = [], [], 0
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, key, text: str | None) -> None:
        words = split_words(text)
        self.keys.append(key)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(text or "") + 16

    def row(self) -> dict:
        """The index row. A word's place counts all words before it in the segment, and one
        unused place after each text, so no phrase runs on into the next text."""
        lengths = np.array([len(t) for t in self.texts])
        word = np.concatenate(self.texts).astype(np.int64)
        place = np.arange(len(word)) + np.repeat(np.arange(len(lengths)), lengths)
        counts = np.bincount(word, minlength=len(self.numbers)).astype(np.int32)
        word = word << 32 | place
        word.sort()
        return {"keys": self.keys, "lengths": lengths.tolist(), "words": b" ".join(self.numbers),
                "counts": counts.tobytes(), "places": word.astype(np.int32).tobytes()}


def build_index(docs: DataFrame, key: str | Column = "doc_id", text: str | Column = "text") -> DataFrame:
    """Write the index of all words of all texts to the shared folder and return it.

    One row per segment: ``segment`` (its number), the ``keys`` and word counts (``lengths``)
    of its texts, its distinct ``words`` and, in their order, how many postings each has
    (``counts``) and the word places they hold (``places``). Null and empty texts have no
    words but are listed. Whole texts are indexed, in memory bounded by a segment.
    """
    rows = docs.select(F.col(key).alias("key") if isinstance(key, str) else key.alias("key"),
                       F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))
    schema = _SEGMENT.format(key=rows.schema["key"].dataType.simpleString())
    kind = pa.list_(pa.int64()) if schema.startswith("keys array<bigint>") else None

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment()

        def flush() -> pa.RecordBatch:
            row = segment.row()
            return pa.RecordBatch.from_arrays(
                [pa.array([row["keys"]], kind), pa.array([row["lengths"]], pa.list_(pa.int32())),
                 *(pa.array([row[c]], pa.binary()) for c in ("words", "counts", "places"))], names=list(row))
        for batch in batches:
            for k, t in zip(batch["key"].to_pylist(), batch["text"]):
                segment.add(k, t.as_py())
                if segment.size >= SEGMENT_BYTES:
                    yield flush()
                    segment = _Segment()
        if segment.keys:
            yield flush()
    path = fresh_path(docs.sparkSession, "phrase-index")
    with rows_at_once(docs.sparkSession, TEXTS_AT_ONCE):
        rows.mapInArrow(build, schema).withColumn("segment", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrases(items: list[tuple[str, str | None]], width: int) -> list[tuple[list[bytes], np.ndarray, list[list[str]]]]:
    """Phrases of ``width`` consecutive words of the items, by length.

    An item with fewer words, but not none, is one phrase. Each entry holds distinct words,
    the phrases as rows of numbers into them, and the ids of the items that hold each phrase.
    """
    owners: defaultdict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = split_words(text)
        for k in range(max(1, len(words) - width + 1)) if words else ():
            owners[tuple(words[k:k + width])].add(item)
    found = []
    for length in sorted({len(p) for p in owners}):
        own = [p for p in owners if len(p) == length]
        words = sorted({w for p in own for w in p})
        number = {w: i for i, w in enumerate(words)}
        found.append((words, np.array([[number[w] for w in p] for p in own]), [sorted(owners[p]) for p in own]))
    return found


class _Postings:
    """One segment, ready for search."""

    def __init__(self, row: dict):
        self.words = pa.array(row["words"].split(), pa.binary())
        self.counts = np.frombuffer(row["counts"], np.int32)
        self.starts = np.cumsum(self.counts) - self.counts
        self.places = np.frombuffer(row["places"], np.int32)
        self.postings = np.repeat(np.arange(len(self.counts)), self.counts) << 32 | self.places
        lengths = np.array(row["lengths"], np.int64)
        self.text_starts = np.cumsum(lengths + 1) - lengths - 1

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Numbers of ``words`` in this segment, -1 for those it lacks."""
        return pc.fill_null(pc.index_in(pa.array(words, pa.binary()), value_set=self.words), -1).to_numpy().astype(np.int64)

    def rarest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of word numbers: their columns by count, and each posting of the rarest
        word as (row, place)."""
        order = np.argsort(self.counts[terms], axis=1, kind="stable")
        word = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
        n = self.counts[word]
        row = np.repeat(np.arange(len(terms)), n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return order, row, self.places[np.repeat(self.starts[word], n) + step].astype(np.int64)

    def exact(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, start) of every occurrence of each row of word numbers as a phrase."""
        order, row, place = self.rarest(terms)
        start = place - order[row, 0]
        for k in range(1, terms.shape[1]):
            column = order[row, k]
            wanted = terms[row, column] << 32 | np.maximum(start + column, 0)
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            there = (self.postings[at] == wanted) & (start >= 0)
            row, start = row[there], start[there]
        return row, start

    def near(self, terms: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, place) where the rarest word of a row has all others within ``reach`` words."""
        order, row, place = self.rarest(terms)
        for k in range(1, terms.shape[1]):
            text = np.searchsorted(self.text_starts, place, side="right") - 1
            low = np.maximum(place - reach, self.text_starts[text])
            high = np.minimum(place + reach, np.r_[self.text_starts, 2**31][text + 1] - 1)
            word = terms[row, order[row, k]] << 32
            there = np.searchsorted(self.postings, word | low) < np.searchsorted(self.postings, word | high, side="right")
            row, place = row[there], place[there]
        return row, place


def _runs(postings: _Postings, row: np.ndarray, first: np.ndarray, past: np.ndarray, owners: list[list[str]]) -> list[tuple]:
    """(text, item, first word, past the last word): overlapping places of an item are joined."""
    text = np.searchsorted(postings.text_starts, first, side="right") - 1
    spans = sorted((t, item, a, b) for t, r, a, b in zip(text.tolist(), row.tolist(), first.tolist(), past.tolist())
                   for item in owners[r])
    joined: list[list] = []
    for t, item, a, b in spans:
        if joined and joined[-1][:2] == [t, item] and a <= joined[-1][3]:
            joined[-1][3] = max(b, joined[-1][3])
        else:
            joined.append([t, item, a, b])
    starts = postings.text_starts
    return [(t, item, a - int(starts[t]), b - int(starts[t])) for t, item, a, b in joined]


def search(index: DataFrame, items: DataFrame, width: int = 13, reach: int | None = None,
           item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Where phrases of ``width`` consecutive words of the ``items`` occur in an index.

    Returns (segment, text, item_id, first, past, exact): words ``first`` to ``past`` - 1 of
    the segment's ``text``-th text are covered by occurrences of phrases of the item. With
    ``reach``, rows with ``exact`` false add the places where all words of a phrase lie
    within ``reach`` words of its rarest word, in any order.

    The items are the query set: they go to the tasks in blocks of ``BLOCK_BYTES``, however
    many there are, and each block is searched in the whole index; its matches are stored before
    the next one is sent. Items without words match nothing.
    """
    spark = index.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = spark.createDataFrame([], _MATCH)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(phrases(own, width))
        with rows_at_once(spark, SEGMENTS_AT_ONCE):
            found = found.union(stored(_search_block(index, shared, reach), "matches"))
        shared.destroy()
    return found


def _search_block(index: DataFrame, shared, reach: int | None) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {c: batch[c][i].as_py() for c in batch.schema.names}
                postings, rows = _Postings(segment), []
                for words, terms, owners in shared.value:
                    terms = postings.numbers(words)[terms]
                    whole = np.flatnonzero((terms >= 0).all(axis=1))
                    if not len(whole):
                        continue
                    row, start = postings.exact(terms[whole])
                    own = [owners[k] for k in whole]
                    rows += [(*r, True) for r in _runs(postings, row, start, start + terms.shape[1], own)]
                    if reach is not None:
                        row, place = postings.near(terms[whole], reach)
                        rows += [(*r, False) for r in _runs(postings, row, place, place + 1, own)]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment["segment"]] * len(rows), pa.int64()), pa.array(columns[0], pa.int32()),
                     pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                     pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.bool_())],
                    names=["segment", "text", "item_id", "first", "past", "exact"])
    return index.select("segment", "lengths", "words", "counts", "places").mapInArrow(find, _MATCH)


def overlap(docs: DataFrame, items: DataFrame, width: int = 13, key: str | Column = "doc_id", reach: int | None = None) -> DataFrame:
    """How much of every text of ``docs`` (key, text) is made of phrases of the ``items``.

    One row per row of ``docs``: key, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (sorted ids of the items with occurrences), and with ``reach`` also ``near``, the
    items of which all words of a phrase lie within ``reach`` words of its rarest one. Texts
    without words have zeros and empty lists; repeated rows and keys stay apart.
    """
    index = build_index(docs, key)
    places = F.sort_array(F.collect_list(F.when(F.col("exact"), F.struct("first", "past"))))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("past"))
    covered = F.aggregate("places", start, lambda a, x: F.struct(
        (a["hit"] + F.greatest(x["past"] - F.greatest(x["first"], a["past"]), F.lit(0))).alias("hit"),
        F.greatest(a["past"], x["past"]).alias("past")))["hit"]
    named = lambda exact: F.sort_array(F.collect_set(F.when(F.col("exact") == exact, F.col("item_id"))))
    found = (search(index, items, width, reach).groupBy("segment", "text")
             .agg(places.alias("places"), named(True).alias("items"), named(False).alias("near"))
             .select("segment", "text", covered.cast("long").alias("n_hit"), "items", "near"))
    texts = (index.select("segment", F.posexplode(F.arrays_zip("keys", "lengths")).alias("text", "of"))
             .select("segment", "text", F.col("of.keys").alias("key"), F.col("of.lengths").cast("long").alias("n_words")))
    return texts.join(found, ["segment", "text"], "left").select(
        "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", *["near"] * (reach is not None))])


def contaminated(least_share: int = 20) -> Column:
    """Whether a row of ``overlap`` counts as contaminated: 1/``least_share`` of its words are hit."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` without the texts that are contaminated by the ``items``.

    Rows are told apart by a number that is stored with them in the shared folder, since a
    second scan of ``docs`` may cut it into other partitions and number the rows differently.
    """
    placed = stored(docs.withColumn("__spot", F.monotonically_increasing_id()), "numbered-texts")
    bad = overlap(placed, items, width, "__spot").where(contaminated()).select(F.col("key").alias("__spot"))
    return placed.join(broadcast_if_small(bad), "__spot", "left_anti").drop("__spot")
