"""A bigram language model whose counts are kept in a log-frequency Bloom filter.

The filter stores a pair of words together with each level from 1 up to the logarithm of
its count. A count is read back by asking for level 1, 2, 3 and so on until the filter says
no, so errors are rare and only ever small. Pairs of all words are counted. The filter is a
table of blocks of bounded size, whose number grows with the corpus: texts send the pairs they
hold to the blocks and get the levels back, so no task needs more than one block at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

# Tokens of the corpus for each block of the filter.
BLOCK_TOKENS = 1 << 16
PROBES, BITS_PER_ENTRY = 3, 8
# Bytes of text (one text at least) that ask for their counts together.
CHUNK_BYTES = 8_000_000
# Added to each token's count, and weight of single-word chances against pair counts.
ADDED, PRIOR = 0.1, 20.0
# The token after the last word; no word holds a space. In lines of text, a line feed stands for it.
END, LINE_END = b" ", b"\n"
# Distinct words that a task counts before it passes them on.
HELD = 300_000

_ENTRIES = "block long, pairs binary, n binary, words binary, counts binary"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, split at ASCII white space after lower-casing A-Z, then one end."""
    return [*(text or "").encode().lower().split(), END]


def _mixed(pair: np.ndarray, level: int) -> np.ndarray:
    x = (pair.astype(np.uint64) + np.uint64(level << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _bits(pair: np.ndarray, level: int, block_bits: int) -> Iterator[np.ndarray]:
    """Places of the bits of (pair, level) inside the pair's block."""
    x = _mixed(pair, level)
    for probe in range(PROBES):
        yield ((x >> np.uint64(probe * 21) & np.uint64((1 << 21) - 1)) % np.uint64(block_bits)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts 1, 2-3, 4-7, ... have levels 1, 2, 3, ..."""
    return np.frexp(counts.astype(np.float64))[1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of word pairs from those of their words. The highest bits name the pair's block,
    the lowest 32 the pair inside it."""
    return _mixed(first * np.uint64(0xD6E8FEB86659FD93) + second, 0)


def pair_levels(block: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The highest level at which each pair (32 bits) is in a block of the filter, 0 if none."""
    level, left, now = np.zeros(len(pair), np.uint8), np.arange(len(pair)), 0
    while len(left):
        now += 1
        there = np.ones(len(left), bool)
        for bit in _bits(pair[left], now, len(block) * 8):
            there &= (block[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        left = left[there]
        level[left] = now
    return level


def level_counts(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that have a level."""
    return np.where(level > 0, 0.75 * 2.0 ** level - 0.5, 0.0)


@dataclass(frozen=True)
class BloomModel:
    """Blocks of the filter with the exact counts of the words whose hashes fall into them
    (block, pairs, words, counts), how many bits name a block, and all and distinct tokens."""

    blocks: DataFrame
    block_bits: int
    total: int
    distinct: int


class _Words:
    """Hashes of the words of some texts, given as their joined lines, and of the pairs they form.

    A text starts after the end of another, as far as the model can tell, so the word before is that
    of the row before, and for the first row that of the last."""

    def __init__(self, lines: bytes):
        self.word = word_hashes(lines.split(b" "))
        ends = self.word == word_hashes([LINE_END])
        self.word[ends] = word_hashes([END])
        self.sizes = np.diff(np.flatnonzero(ends), prepend=-1)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pair = pair_hashes(np.roll(self.word, 1), self.word)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values`` up to each of the ``ends``, from the one before."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), kind)


def _dealt(block_bits: int, pairs: np.ndarray, n: np.ndarray, words: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """One row per block for sorted hashes of pairs and words and what belongs to them."""
    pair_block, word_block = (x >> np.uint64(64 - block_bits) for x in (pairs, words))
    blocks = np.union1d(pair_block, word_block)
    pair_ends, word_ends = (np.searchsorted(x, blocks, side="right") for x in (pair_block, word_block))
    return {"block": pa.array(blocks.astype(np.int64)), "pairs": _cut(pairs.astype(np.uint32), pair_ends), "n": _cut(n, pair_ends),
            "words": _cut(words, word_ends), "counts": _cut(counts, word_ends)}


def _chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, int, bytes]]:
    """(first row, rows, joined lines of the texts) for runs of rows with about ``CHUNK_BYTES`` of text.

    A line holds the tokens of a text, with a space between any two."""
    first, lines, size = 0, [], 0
    for value in batch[text]:
        value = value.as_py()
        lines.append(b" ".join([*tokens(value)[:-1], LINE_END]))
        size += len(value or "")
        if size >= CHUNK_BYTES:
            yield first, len(lines), b" ".join(lines)
            first, lines, size = first + len(lines), [], 0
    if lines:
        yield first, len(lines), b" ".join(lines)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n) over all texts; counted in each task before anything is sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["token", "n"])
        for batch in batches:
            for value in batch[text]:
                seen.update(tokens(value.as_py()))
                if len(seen) >= HELD:
                    yield flush()
                    seen.clear()
        if seen:
            yield flush()
    return docs.select(text).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _build_block(table: pa.Table) -> pa.Table:
    """A block of the filter from all its pairs, with the words that belong to it."""
    pair, at = np.unique(_joined(table["pairs"], np.uint32), return_inverse=True)
    level = _levels(np.bincount(at, _joined(table["n"], np.int32), len(pair)))
    bits = np.zeros(max(64, int(level.sum())) * BITS_PER_ENTRY, bool)
    for now in range(1, int(level.max(initial=0)) + 1):
        for bit in _bits(pair[level >= now], now, len(bits)):
            bits[bit] = True
    words, counts = _joined(table["words"], np.uint64), _joined(table["counts"], np.int64)
    order = np.argsort(words)
    return pa.table({"block": table["block"][:1], "pairs": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
                     "words": pa.array([words[order].tobytes()], pa.binary()), "counts": pa.array([counts[order].tobytes()], pa.binary())})


def fit_bloom_model(docs: DataFrame, counts: DataFrame, text: str = "text") -> BloomModel:
    """Learn the pair counts of all texts of ``docs``, whose ``word_counts`` are ``counts``."""
    whole = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    total = whole["total"] or 0
    block_bits = min(32, max(1, (total // BLOCK_TOKENS).bit_length()))
    none = np.zeros(0, np.uint64)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, lines in _chunks(batch, text):
                pair, n = np.unique(_Words(lines).pair, return_counts=True)
                yield pa.RecordBatch.from_pydict(_dealt(block_bits, pair, n.astype(np.int32), none, none))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = word_hashes(batch["token"].to_pylist())
            order = np.argsort(hashes)
            yield pa.RecordBatch.from_pydict(_dealt(block_bits, none, none, hashes[order], batch["n"].to_numpy()[order]))
    entries = docs.select(text).mapInArrow(pairs, _ENTRIES).union(counts.select("token", "n").mapInArrow(words, _ENTRIES))
    blocks = entries.groupBy("block").applyInArrow(_build_block, "block long, pairs binary, words binary, counts binary")
    return BloomModel(stored(blocks, "bloom-blocks"), block_bits, total, whole["distinct"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block, the filter's own (chunk -1) first -> levels and counts for the others."""
    own, bits, words, counts = None, None, None, None
    for batch in batches:
        block = batch["block"].to_numpy()
        edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]) if len(block) else []
        for low, high in zip(edges, edges[1:]):
            rows = batch.slice(low, high - low)
            if own != block[low]:  # a block that nothing was learned for is empty
                own, bits, words, counts = block[low], np.zeros(64, np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.int64)
            if rows["chunk"][0].as_py() < 0:
                bits, words, counts = (_joined(rows[c][:1], t) for c, t in (("pairs", np.uint8), ("words", np.uint64), ("counts", np.int64)))
                rows = rows.slice(1)
            if rows.num_rows:
                asked = _joined(rows["words"], np.uint64)
                at = np.searchsorted(words, asked)
                found = np.append(words, 0)[at] == asked
                n = np.where(found & (at < len(words)), np.append(counts, 0)[at], 0)
                ends = [np.cumsum(pc.binary_length(rows[c]).to_numpy()) // size for c, size in (("pairs", 4), ("words", 8))]
                yield pa.RecordBatch.from_pydict({
                    "chunk": rows["chunk"], "block": rows["block"],
                    "pairs": _cut(pair_levels(bits, _joined(rows["pairs"], np.uint32)), ends[0]), "words": _cut(n, ends[1])})


def score_texts(docs: DataFrame, model: BloomModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words
    with a constant added to each count, ``n_known`` the tokens with a count above 0. Null and
    empty texts are one end token. Texts are taken in chunks, which ask for each of their
    distinct words and pairs once. Counts of single words are exact, however rare they are.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    block_bits, size = model.block_bits, model.total + ADDED * (model.distinct + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, lines in _chunks(batch, "text"):
                keys = pa.concat_arrays([batch["key"].slice(first, n)])
                yield pa.RecordBatch.from_pydict({
                    "keys": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), keys), "length": pa.array([len(lines)], pa.int64()),
                    "texts": pa.array([pa.compress(lines, "zstd", asbytes=True)], pa.binary())})

    def unpack(texts: bytes, length: int) -> _Words:
        return _Words(pa.decompress(texts, length, "zstd", asbytes=True))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts, length in zip(*(batch[c].to_pylist() for c in ("chunk", "texts", "length"))):
                own = unpack(texts, length)
                pair, words = np.unique(own.pair), np.unique(own.word)
                asked = _dealt(block_bits, pair, pair, words, words)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array(np.full(len(asked["block"]), chunk)), **{c: asked[c] for c in ("block", "pairs", "words")}})

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        own = unpack(table["pairs"][0].as_py(), table["length"][0].as_py())
        n = _joined(table["words"][1:], np.int64)[np.unique(own.word, return_inverse=True)[1]].astype(float)
        level = _joined(table["pairs"][1:], np.uint8)[np.unique(own.pair, return_inverse=True)[1]]
        before = np.roll(n, 1)
        both = np.minimum(level_counts(level), np.minimum(n, before))  # no pair is more frequent than its words
        total = lambda x: pa.array(np.add.reduceat(x, own.starts))
        return pa.table({
            "key": table["keys"][0].values, "n_tokens": pa.array(own.sizes), "n_known": total((n > 0).astype(np.int64)),
            "base_score": total(np.log10((n + ADDED) / size)),
            "score": total(np.log10((both + PRIOR * (n + ADDED) / size) / (before + PRIOR)))})

    chunks = stored(rows.mapInArrow(pack, f"keys array<{kind}>, length long, texts binary")
                    .withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    asked = chunks.select("chunk", "texts", "length").mapInArrow(ask, "chunk long, block long, pairs binary, words binary")
    blocks = model.blocks.select(F.lit(-1).cast("long").alias("chunk"), "block", "pairs", "words", "counts")
    answers = (blocks.unionByName(asked, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "chunk")
               .mapInArrow(_answer, "chunk long, block long, pairs binary, words binary"))
    texts = chunks.select("chunk", F.lit(-1).cast("long").alias("block"), F.col("texts").alias("pairs"), "keys", "length")
    return (texts.unionByName(answers, allowMissingColumns=True).groupBy("chunk")
            .applyInArrow(score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("key", key))
