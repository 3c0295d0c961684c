"""Exact similarity join of embeddings by cosine, for removing near-duplicates.

On unit vectors a cosine limit is a distance limit, so metric rules apply. Every vector
belongs to the cell of its nearest pivot. Two vectors within the distance ``reach`` of each
other can lie in two cells, but then, by the triangle inequality, the second is at most
2 * reach further from the first one's pivot than from its own. Only such vectors are copied
into a neighbouring cell, and after that cells are joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, roots, unite
from tidemark.session import materialize

# Rows of a cell that meet in one task at a time, aimed-at rows of a cell, and most pivots.
BLOCK_ROWS = 4096
CELL_ROWS = 8192
MOST_PIVOTS = 1024


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows of ``values`` scaled to length 1; scaling by the largest part first avoids overflow."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _cells(pivots: np.ndarray, reach: float):
    """Task function: the cell of each vector, then the earlier cells that need a copy of it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sqrt(np.maximum(2 - 2 * _unit(_matrix(batch["vector"])) @ pivots.T, 0))
                home = away.argmin(axis=1)
                near = away - away.min(axis=1, keepdims=True) <= 2 * reach + 1e-6
                near &= np.arange(len(pivots)) < home[:, None]
                cells = [[h, *np.flatnonzero(row).tolist()] for h, row in zip(home.tolist(), near)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "cells"])
    return assign


def _links(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a cosine of at least ``least``.

    Products in single precision decide all pairs but those near the limit, which are
    computed again in double precision.
    """
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    margin = 1e-6 * (8 + left.shape[1] / 4)
    linked = rough >= least - margin
    if linked.any():
        a, b = np.divmod(np.flatnonzero(linked & (rough <= least + margin)), len(right))
        linked[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= least
    return linked


def _join_units(least: float):
    """Task function: rows sorted by unit -> (row, n_links, root) for rows with links."""
    def join(unit: pa.Table) -> pa.RecordBatch:
        side, row, copies = (unit[c].to_numpy() for c in ("side", "row", "copies"))
        vectors = _unit(_matrix(unit["vector"]))
        # Side 0 asks; sides 1 (rows of the cell) and 2 (copies from later cells) answer.
        asks, answers = np.flatnonzero(side == 0), np.flatnonzero(side > 0)
        asking, answering = vectors[asks], vectors[answers]
        del vectors
        guests = side[answers] == 2
        number = np.unique(row, return_inverse=True)[1]
        parent, found = np.arange(len(row)), np.zeros(len(row), np.int64)
        for k in range(0, len(asks), 256):
            own = asks[k:k + 256]
            linked = _links(asking[k:k + 256], answering, least)
            # Most rows link with nothing but themselves, so only the others are counted and united.
            linked &= row[own][:, None] != row[answers]
            some = linked.any(axis=1)
            own, linked = own[some], linked[some]
            if len(own):
                found[own] += linked @ copies[answers]
                found[answers[guests]] += copies[own] @ linked[:, guests]
                a, b = np.nonzero(linked)
                unite(parent, number[own][a], number[answers][b])
        ids = np.unique(row)
        total = np.zeros(len(ids), np.int64)
        np.add.at(total, number, found)
        some = np.flatnonzero((total > 0) | (roots(parent, np.arange(len(ids))) != np.arange(len(ids))))
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(total[some]), pa.array(ids[roots(parent, some)])],
                                          names=["row", "n_links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            units = batch["unit"].to_numpy()
            starts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1), len(units)] if len(units) else []
            for low, high in zip(starts, starts[1:]):
                if held and held[-1]["unit"][0].as_py() != units[low]:
                    yield join(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(low, high - low))
        if held:
            yield join(pa.Table.from_batches(held))
    return run


def embedding_near_duplicates(vectors: DataFrame, least: float = 0.9, key: str = "vec_id",
                              vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: key, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``least``, ``component_id`` is
    the smallest key reachable over such links, the row's own included, and ``kept`` marks
    the row with that key. Vectors that are null, empty or zero, or hold nulls or non-finite
    numbers, link with nothing, nor do vectors of different lengths. Repeated vectors are
    compared once. Groups of any size are split into blocks, and only each row's link count
    and a link to its group's root leave a task, never all pairs.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    distinct = materialize(rows.where(sound).groupBy("vector").agg(F.count("*").alias("copies"), F.min("key").alias("least"))
                           .withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("vector")))
    found = None
    for size in distinct.groupBy("size").count().collect():
        links = _same_size(distinct.where(F.col("size") == size["size"]), size["count"], least)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found)
    groups = components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    counts = found.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    # Groups are settled by row numbers; vectors only take part in the two joins that need them.
    linked = groups.join(distinct.select("row", "least"), "row")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(smallest, "component").select("row", "component_id")
    known = distinct.join(linked, "row", "left").join(counts, "row", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"))
    # The hash comes first, so that sorting for the join rarely has to compare whole vectors.
    rows, known = (df.withColumn("hash", F.xxhash64("vector")) for df in (rows, known))
    return (rows.join(known, ["hash", "vector"], "left").withColumn("component_id", F.coalesce("component_id", "key"))
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))


def _same_size(rows: DataFrame, count: int, least: float) -> DataFrame:
    """(row, n_links, root) among distinct vectors of one length."""
    spark = rows.sparkSession
    n_pivots = min(MOST_PIVOTS, math.ceil(count / CELL_ROWS))
    pivots = rows.select("vector").orderBy(F.xxhash64("vector")).limit(n_pivots).toArrow()
    reach = math.sqrt(max(0.0, 2 - 2 * least))
    schema = f"row long, copies long, vector {rows.schema['vector'].dataType.simpleString()}, cells array<int>"
    placed = materialize(rows.select("row", "copies", "vector").mapInArrow(_cells(_unit(_matrix(pivots["vector"])), reach), schema))
    spread = placed.select("row", "copies", "vector", F.posexplode("cells").alias("place", "cell"))
    sizes = F.broadcast(materialize(spread.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("place") == 0) / BLOCK_ROWS).alias("asking"), F.ceil(F.count("*") / BLOCK_ROWS).alias("answering"))))
    spread = spread.join(sizes, "cell")
    own, other = F.xxhash64("row"), F.xxhash64("row", F.lit(1))
    asks = spread.where("place = 0").select(
        "cell", F.pmod(own, "asking").alias("a"), F.explode(F.sequence(F.lit(0), F.col("answering") - 1)).alias("b"),
        F.lit(0).alias("side"), "row", "copies", "vector")
    answers = spread.where("asking > 0").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("a"), F.pmod(other, "answering").alias("b"),
        F.when(F.col("place") == 0, 1).otherwise(2).alias("side"), "row", "copies", "vector")
    units = asks.union(answers).select(F.xxhash64("cell", "a", "b").alias("unit"), "side", "row", "copies", "vector")
    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_join_units(least), "row long, n_links long, root long"))
