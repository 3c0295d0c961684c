"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most shingles
differ in few bits. Fingerprints within a small Hamming distance are found with BK-trees:
every node's children are keyed by their distance to it, and by the triangle inequality a
search only follows keys within the radius of its own distance to the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, roots, unite
from tidemark.llm.phrase_index import TEXTS_AT_ONCE, rows_at_once
from tidemark.session import materialize, stored

SEED = 42
# Fingerprints of one group that share a tree; larger groups are split into several trees,
# each of which is searched by the members of every other.
TREE_SIZE = 4096
# Tree nodes visited at once by all searches of a task.
VISITS = 500_000


def fingerprint(text: str | None, width: int) -> int:
    """The signed 64-bit SimHash of ``text`` over its shingles of ``width`` words.

    Words are split at ASCII white space after lower-casing A-Z. Shorter texts are one
    shingle; a text without words (null and empty too) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 255):  # a byte holds the counts of 255 rows, which sums eight times faster
        ones += np.unpackbits(hashes[k:k + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: str | Column, width: int) -> Column:
    """Column of SimHash fingerprints of a string column."""
    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(x.as_py(), width) for x in batch], pa.int64())
    return column(text)


def _block_keys(radius: int, blocks: int) -> Column:
    """Keys of which two fingerprints within ``radius`` share at least one.

    The bits are cut into ``blocks`` runs. At most ``radius`` of them can differ, so all
    bits agree in some choice of ``blocks - radius`` runs; a key is one choice with its bits.
    """
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)))


def _grow(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of the ``values`` of each ``group`` (sorted): first nodes, parents, keys.

    All trees grow level by level together: the first value of a subtree becomes its node,
    the others go on to the child subtree keyed by their distance to it.
    """
    parent, key = np.full(len(values), -1), np.zeros(len(values), np.int64)
    rest, subtree, top = np.arange(len(values)), group, None
    while len(rest):
        first = np.r_[True, subtree[1:] != subtree[:-1]]
        nodes = rest[first]
        top = nodes if top is None else top
        owner = nodes[np.cumsum(first) - 1][~first]
        rest = rest[~first]
        distance = np.bitwise_count(values[rest] ^ values[owner]).astype(np.int64)
        parent[rest], key[rest] = owner, distance
        subtree = owner * 65 + distance
        order = np.argsort(subtree, kind="stable")
        rest, subtree = rest[order], subtree[order]
    return top, parent, key


def _search(values: np.ndarray, group: np.ndarray, asks: np.ndarray, ask_group: np.ndarray,
            radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ask, node) index pairs within ``radius``: each ask is searched in its group's tree."""
    top, parent, key = _grow(values, group)
    edges = parent * 65 + key
    children = np.argsort(edges, kind="stable")
    edges = edges[children]
    start = top[np.searchsorted(group[top], ask_group)]
    waiting = [(np.arange(len(asks)), start)]
    while waiting:
        ask, node = waiting.pop()
        if len(ask) > VISITS:
            half = len(ask) // 2
            waiting += [(ask[:half], node[:half]), (ask[half:], node[half:])]
            continue
        distance = np.bitwise_count(asks[ask] ^ values[node]).astype(np.int64)
        near = distance <= radius
        yield ask[near], node[near]
        low = np.searchsorted(edges, node * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(edges, node * 65 + np.minimum(distance + radius, 64), side="right")
        n = high - low
        if n.sum():
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            waiting.append((np.repeat(ask, n), children[np.repeat(low, n) + step]))


def _link_cells(radius: int):
    """Task function: rows (cell, tree, print) sorted by cell -> links (a, b), at most one a row."""
    def link(table: pa.Table) -> pa.Table:
        cell, tree, value = (table[c].to_numpy() for c in ("cell", "tree", "print"))
        order = np.lexsort((value, cell))
        cell, tree, value = cell[order], tree[order], value[order]
        number = np.cumsum(np.r_[False, cell[1:] != cell[:-1]])
        own, guests = np.flatnonzero(tree), np.flatnonzero(tree == 0)
        component = np.arange(len(value))
        # Where two parts meet, one is the tree and the other asks; else the tree's own rows ask.
        asks = np.flatnonzero(np.isin(number, number[own]) & ((tree == 0) | ~np.isin(number, number[guests])))
        if len(asks):
            bits = value.view(np.uint64)
            for ask, node in _search(bits[own], number[own], bits[asks], number[asks], radius):
                unite(component, asks[ask], own[node])
        root = roots(component, np.arange(len(value)))
        linked = root != np.arange(len(value))
        return pa.table({"a": value[linked], "b": value[root[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            if rows >= 200_000:  # the last cell may go on in the next batch
                table = pa.Table.from_batches(held).combine_chunks()
                cells = table["cell"].to_numpy()
                whole = int(np.searchsorted(cells, cells[-1]))
                if whole:
                    yield from link(table.slice(0, whole)).to_batches()
                    held = table.slice(whole).combine_chunks().to_batches()
                    rows = table.num_rows - whole
        if held:
            yield from link(pa.Table.from_batches(held)).to_batches()
    return run


def near_links(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` within ``radius`` bits.

    Two fingerprints are connected by the links if and only if a chain of steps of at most
    ``radius`` bits connects them; pairs inside a group are not all written out.
    Fingerprints meet in groups that agree in a choice of bit runs, and each group has its
    own BK-tree, sent to the tasks through a shuffle: all trees together grow with the
    corpus, so they are never broadcast. A group over ``TREE_SIZE`` is split into several
    trees, searched by each other's members in separate cells.
    """
    blocks = blocks or radius + 2
    keyed = prints.select("print", F.explode(_block_keys(radius, blocks)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    cells = (keyed.join(sizes, "key").withColumn("parts", F.ceil(F.col("n") / TREE_SIZE))
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                     (F.col("part") <= F.col("other")).alias("tree"), "print"))
    return (cells.withColumn("tree", F.col("tree").cast("int")).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_link_cells(radius), "a long, b long").distinct())


def near_components(rows: DataFrame, radius: int) -> DataFrame:
    """(print, component) for fingerprints of ``rows`` that have a neighbour; others are alone."""
    return components(near_links(rows.select("print").distinct(), radius)).withColumnRenamed("node", "print")


def simhash_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4,
                            text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``fingerprint`` (long) and ``component_id``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links, the row's own included (null
    if all of them are null). Texts that are null, empty or without words all have
    fingerprint 0 and are linked like any other. Repeated rows and keys stay. Other columns
    are left out, whatever their names.
    """
    rows = materialize(docs.select(F.col(key).alias("key"), fingerprints(text, width).alias("print")))
    found = materialize(near_components(rows, radius))
    keys = (rows.groupBy("print").agg(F.min("key").alias("least")).join(found, "print", "left")
            .withColumn("component", F.coalesce("component", "print")))
    least = keys.groupBy("component").agg(F.min("least").alias("component_id"))
    keys = keys.join(least, "component").select("print", "component_id")
    return rows.join(keys, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest key.

    Null keys come last; among rows with equal keys the first one read stays. Rows are told
    apart by a number that is stored with them in the shared folder, since a second scan of
    ``docs`` may cut it into other partitions and number the rows differently.
    """
    placed = stored(docs.withColumn("__spot", F.monotonically_increasing_id()), "numbered-texts")
    with rows_at_once(docs.sparkSession, TEXTS_AT_ONCE):
        rows = materialize(placed.select("__spot", F.col(key).alias("key"), fingerprints(text, width).alias("print")))
    found = near_components(rows, radius)
    rows = rows.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = F.struct(F.col("key").isNull(), "key", "__spot")
    kept = materialize(rows.groupBy("component").agg(F.min(first).alias("first")).select("first.__spot"))
    return placed.join(kept, "__spot", "left_semi").drop("__spot")
