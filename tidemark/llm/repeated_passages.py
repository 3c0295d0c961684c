"""Remove passages that occur more than once in a corpus, byte for byte.

Texts are cut into short overlapping pieces such that equal passages always land in pieces of
the same cell: a cell is named by the smallest hash of any 48 bytes in the passage. Equal
pieces are counted by digest. Where a cell holds different pieces, a suffix array of the cell
finds the passages that they share. Cells too large for one task are cut again by more hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_path

# Bytes whose hash names a cell; passages are longer.
GRAM = 48
# How texts are cut, and how cells too large for one task are cut again: the hashes that name a
# cell and the most passages in a piece. The last pieces are single passages, so that equal
# digests show every repeat and nothing is left to compare, however large the cell.
CUTS = ((1, 256), (6, 16), (6, 1))
# Passages hashed at once.
BLOCK_STARTS = 1 << 19
# Different text of one cell that a single suffix array takes.
CELL_BYTES = 1 << 18
# Pieces of a cell up to which each is first looked up in the others.
FEW = 64
# No UTF-8 text holds this byte, so it separates pieces.
SEPARATOR = b"\xff"


def _sorted_suffixes(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts of all suffixes of ``text`` in lexicographic order, a number for the first
    ``size`` bytes from every start, equal for equal bytes, and that size. It is over half of
    ``width``, or less if already no two are equal.

    Suffixes are sorted by their first bytes. Those that tie are sorted by what the order so far
    says of the suffixes after these bytes, which doubles the bytes compared each time.
    """
    n, size = len(text), min(7, width)
    letters = np.zeros(n + size, np.int64)
    letters[:n] = np.frombuffer(text, np.uint8)
    letters[:n] += 1  # 0 is the end of the text
    key = np.zeros(n, np.int64)
    for k in range(size):
        key = key << 9 | letters[k:n + k]
    order = np.argsort(key)
    rank, tied, key = np.zeros(n, np.int64), np.arange(n), key[order]
    classes, depth = rank, size
    while len(tied):
        # A suffix ranks by the first place of those it ties with, from 1.
        first = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))] + 1
        if size <= width:
            classes, depth = rank.copy(), size
        tied = tied[~(first & np.append(first[1:], True))]
        starts = order[tied]
        after = starts + size
        key = rank[starts] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)], 0)
        within = np.argsort(key)
        order[tied], key = starts[within], key[within]
        size *= 2
    return order, classes, depth


def suffix_order(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order."""
    return _sorted_suffixes(text, 7)[0].tolist()


def shared_starts(text: bytes, width: int) -> np.ndarray:
    """Starts, ascending, of the ``width`` bytes that occur elsewhere in ``text`` too and hold no separator."""
    if len(text) <= width:
        return np.zeros(0, np.int64)
    order, classes, size = _sorted_suffixes(text, width)
    order = order[order <= len(text) - width]
    a, b, rest = order[:-1], order[1:], width - size
    # Two runs of ``size`` bytes cover a passage.
    same = (classes[a] == classes[b]) & (classes[a + rest] == classes[b + rest])
    separators = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) == SEPARATOR[0]))
    shared = np.zeros(len(text), bool)
    shared[a[same]] = shared[b[same]] = True
    starts = np.flatnonzero(shared)
    return starts[separators[starts + width] == separators[starts]]


def may_share(texts: list[bytes], width: int) -> list[bool]:
    """Which of ``texts`` may hold ``width`` bytes that also start elsewhere in them.

    Such a passage holds one of the blocks, three quarters as long, that start at regular
    distances in its text; so a text none of whose blocks is found elsewhere shares nothing.
    """
    size = width - width // 4
    whole, start, found = SEPARATOR.join(texts), 0, []
    for text in texts:
        found.append(any(
            whole.find(block) != start + k or whole.find(block, start + k + 1) >= 0
            for k in range(0, len(text) - size + 1, width - size + 1) for block in [text[k:k + size]]))
        start += len(text) + 1
    return found


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans (starts ascending) as separate spans."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    first = np.append(True, starts[1:] > reach[:-1])
    return starts[first], reach[np.append(first[1:], True)]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(text: bytes, width: int, hashes: int, most: int) -> Iterator[tuple[int, int, int, bool]]:
    """Cell, start, end of each piece of ``text``, and whether it may repeat a passage in itself.

    Each ``width`` bytes lie in one piece. Equal ones name the same cell wherever they are.
    """
    places = np.uint64(2 * BLOCK_STARTS - 1)
    for offset in range(0, len(text) - width + 1, BLOCK_STARTS):
        grams = np.frombuffer(text, np.uint8, min(BLOCK_STARTS + width - 1, len(text) - offset), offset).astype(np.uint64) + np.uint64(1)
        factor = 0x9E3779B97F4A7C15
        for size in (1, 2, 4, 8, 16):  # hashes of twice as many bytes each time, up to 32; then of 16 and 32 together
            half, grams = grams, grams[:-size] * np.uint64(pow(factor, size, 1 << 64)) + grams[size:]
        grams = half[:len(half) - 32] * np.uint64(pow(factor, 32, 1 << 64)) + grams[16:]
        cell, inner = None, None
        for k in range(hashes):
            mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * 0x632BE59BD9B4E019 * k & (1 << 64) - 1)
            mixed ^= mixed >> np.uint64(29)
            least = _sliding_least((mixed & ~places) | np.arange(len(mixed), dtype=np.uint64), width - GRAM + 1) & places
            name = mixed[least]
            cell = name if cell is None else (cell * np.uint64(factor)) ^ name
            inner = least if inner is None else inner
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        names = cell.view(np.int64)[edges[:-1]].tolist()
        for name, low, high in zip(names, edges, edges[1:]):
            for a in range(low, high, most):
                b = min(a + most, high)
                yield name, offset + a, offset + b + width - 1, bool(inner[a] != inner[b - 1])


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again; Parquet takes less room than a checkpoint,
    and Zstandard less than Parquet's usual compression, since most of it is text."""
    path = fresh_path(df.sparkSession, "passages")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cut(texts: DataFrame, width: int, hashes: int, most: int) -> DataFrame:
    """Pieces of all texts: key, cell, digest, start, end, inner."""
    def cut(batches):
        for batch in batches:
            rows = []
            for key, outer, text in zip(batch["key"], batch["cell"], batch["text"]):
                for cell, start, end, inner in pieces(text, width, hashes, most):
                    digest = xxhash.xxh64_intdigest(text[start:end], seed=outer & 0xFFFFFFFF) - (1 << 63)
                    rows.append((key, cell ^ outer, digest, start, end, inner))
                    if len(rows) == 100_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)
    columns = ["key", "cell", "digest", "start", "end", "inner"]
    return texts.mapInPandas(cut, "key long, cell long, digest long, start int, end int, inner boolean")


def _compare(cells: DataFrame, width: int) -> DataFrame:
    """Passages that the pieces of each cell share: cell, digest, low, high (places in the piece)."""
    columns = ["cell", "digest", "low", "high"]

    def found(held):
        text = SEPARATOR.join(t for _, _, t in held)
        starts, ends = joined_spans(*(lambda s: (s, s + width))(shared_starts(text, width)))
        bases = np.cumsum([0] + [len(t) + 1 for _, _, t in held])
        which = np.searchsorted(bases, starts, side="right") - 1
        return pd.DataFrame([(*held[k][:2], a - bases[k], b - bases[k]) for k, a, b in zip(which, starts, ends)], columns=columns)

    def compare(batches):
        for batch in batches:
            held, size = [], 0
            for cell, members in zip(batch["cell"], batch["members"]):
                own = [(cell, m["digest"], bytes(m["text"])) for m in members]
                if len(own) <= FEW:
                    own = [m for m, shares in zip(own, may_share([m[2] for m in own], width)) if shares]
                held += own
                size += sum(len(m[2]) for m in own)
                if size >= CELL_BYTES:
                    yield found(held)
                    held, size = [], 0
            if held:
                yield found(held)
    return cells.mapInPandas(compare, "cell long, digest long, low long, high long")


def _placed(cut: DataFrame, found: DataFrame) -> DataFrame:
    """Spans found in pieces, as the spans of each text that holds these pieces."""
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))
    return cut.join(found, ["cell", "digest"]).groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _repeated(texts: DataFrame, width: int, level: int = 0) -> DataFrame:
    """Spans of ``texts`` (key, cell, text) that repeat within their cell: key and spans, which may overlap."""
    cut = _stored(_cut(texts, width, *CUTS[level]))
    distinct = cut.groupBy("cell", "digest").agg(
        F.count("*").alias("n"), F.max("inner").alias("inner"), F.min(F.struct("key", "start", "end")).alias("at"))
    length = F.col("at.end") - F.col("at.start")
    if CUTS[level][1] > 1:
        # Most pieces are alone in their cell and hold nothing to compare, unless they may repeat a passage in themselves.
        cell = Window.partitionBy("cell")
        compared = (F.min("n").over(cell) == 1) & ((F.count("*").over(cell) > 1) | F.max("inner").over(cell))
        distinct = _stored(distinct.select("cell", "digest", "n", "at", compared.alias("compared"), (F.sum(length).over(cell) > CELL_BYTES).alias("large"))
                                   .where("compared or n > 1"))
    whole = distinct.where("n > 1").select("cell", "digest", F.lit(0).cast("long").alias("low"), length.alias("high"))
    if CUTS[level][1] == 1:
        return _placed(cut, whole)
    asked = (distinct.where("compared").groupBy("at.key")
             .agg(F.collect_list(F.struct("cell", "digest", "large", "at.start", "at.end")).alias("asked")))
    piece = F.expr("substring(text, int(one.start) + 1, int(one.end - one.start))")
    read = _stored(texts.select("key", "text").join(asked, "key").select("text", F.explode("asked").alias("one"))
                       .select("one.cell", "one.digest", "one.large", piece.alias("text")))
    small = read.where("not large").groupBy("cell").agg(F.collect_list(F.struct("digest", "text")).alias("members"))
    found = whole.unionByName(_compare(small, width))
    large = read.where("large")
    if not large.isEmpty():
        named = _stored(large.select(F.monotonically_increasing_id().alias("key"), "cell", "digest", "text"))
        finer = _repeated(named.select("key", "cell", "text"), width, level + 1)
        found = found.unionByName(finer.join(named.drop("text"), "key")
                                  .select("cell", "digest", F.inline("spans").alias("low", "high")))
    return _placed(cut, found)


def remove_repeated_passages(docs: DataFrame, width: int = 200, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary) and ``removed`` (array of start and end, in bytes).

    Every byte is removed that lies in ``width`` bytes of a text which also start anywhere
    else, in the same text or another; copies may overlap, and none is spared. Null and empty
    texts keep nothing and lose nothing; repeated rows count as copies of each other. Since
    cuts fall between any two bytes, what is kept need not be valid UTF-8. Columns named kept
    or removed are replaced.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    rest = docs.drop("kept", "removed")
    rows = _stored(rest.select(F.monotonically_increasing_id().alias("key"), F.struct(*rest.columns).alias("row")))
    body = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    texts = rows.where(F.octet_length(body) >= width).select("key", F.lit(0).cast("long").alias("cell"), body.alias("text"))
    spans = _repeated(texts, width)

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for body, own in zip(texts, spans):
            own = [] if own is None else own
            starts, ends = joined_spans(*(np.array([s[k] for s in own], dtype=np.int64) for k in ("start", "end")))
            starts, ends = starts.tolist(), ends.tolist()
            kept = b"".join(body[a:b] for a, b in zip([0, *ends], [*starts, len(body)]))
            out.append((kept, [{"start": a, "end": b} for a, b in zip(starts, ends)]))
        return pd.DataFrame(out, columns=["kept", "removed"])

    return rows.join(spans, "key", "left").select("row.*", remove(body, "spans").alias("found")).select(*rest.columns, "found.*")
