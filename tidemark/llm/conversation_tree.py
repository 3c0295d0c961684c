"""Prefix tree of conversations: which first turns they share, and what sharing would save.

Identical conversations are collapsed into one weighted sequence first. A sequence that is a
proper prefix of another one is no leaf; an anti-join finds those. Then every prefix of every
sequence is counted by its weight, which gives the nodes of the tree.

A prefix is named by two 64-bit hashes of each of its turns and their places, summed up. Sums
run within slices of a conversation and start from the totals of earlier slices, so no task
needs all turns of a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sliced import number_rows
from tidemark.session import materialize, stored

# Turns of a conversation that one task sums up at a time.
SLICE = 1 << 16
# Width of the id ranges whose members are joined to one text before they are hashed.
ID_RANGE = 512


def _null_first(turn: Column) -> Column:
    """The slice of a turn's number; turns without a number come in a slice before all others."""
    return F.coalesce(F.floor(turn / SLICE), F.lit(-(1 << 62))).cast("long")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, turn_hash, n_bytes): the turns of each conversation, numbered from 1.

    They are ordered by turn (null first), then role and text; repeated rows are turns of their
    own. A null role or text is empty. Rows without a conv_id are left out.
    """
    turns = (conversations.where("conv_id is not null")
             .select("conv_id", F.col("turn").cast("long").alias("turn"),
                     *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
             .withColumn("part", _null_first(F.col("turn"))))
    turns = number_rows(turns, ["conv_id"], ["part"], ["turn", "role", "text"], "place")
    name = F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))
    return turns.select("conv_id", (F.col("place") + 1).alias("depth"), name.alias("turn_hash"),
                        F.octet_length("text").cast("long").alias("n_bytes"))


def with_shared_starts(turns: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Rebuild every conversation c: its first h turns come from conversation c - c % family.

    h is a checksum of c modulo ``most``. A shorter first conversation gives all its turns, a
    missing one none; c's own turns after its first h follow. Returns the columns of
    ``numbered_turns`` and ``length``; a conversation left without turns has one row of depth 0.
    """
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).alias("h")
    sizes = materialize(turns.groupBy("conv_id").agg(F.max("depth").alias("own")))
    first = sizes.select(F.col("conv_id").alias("first_id"), F.col("own").alias("first_own"))
    plan = sizes.select("conv_id", "own", h, (F.col("conv_id") - F.col("conv_id") % family).alias("first_id"))
    plan = plan.join(first, "first_id", "left").select(
        "conv_id", "first_id", "h", F.least("h", F.coalesce("first_own", F.lit(0))).alias("taken"), "own")
    plan = plan.withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0)))
    own = turns.join(plan.select("conv_id", "h", "taken", "length"), "conv_id").where("depth > h").select(
        "conv_id", (F.col("depth") - F.col("h") + F.col("taken")).alias("depth"), "turn_hash", "n_bytes", "length")
    heads = turns.where(F.col("depth") < most).withColumnRenamed("conv_id", "first_id")
    taken = heads.join(plan.select("conv_id", "first_id", "taken", "length"), "first_id").where("depth <= taken")
    bare = plan.where("length = 0").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("turn_hash"), F.lit(0).cast("long").alias("n_bytes"), "length")
    return own.unionByName(taken.select(*own.columns)).unionByName(bare)


def _running(rows: DataFrame, values: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with ``values`` replaced by their sums from the conversation's start (or end) to each row."""
    order = (lambda c: F.col(c).desc()) if backwards else F.col
    rows = rows.withColumn("slice", F.floor(F.col("depth") / SLICE))
    before = Window.partitionBy("conv_id").orderBy(order("slice")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "slice").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "slice", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values])
    within = Window.partitionBy("conv_id", "slice").orderBy(order("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({v: F.sum(v).over(within) for v in values}).join(totals, ["conv_id", "slice"])
    return summed.withColumns({v: F.col(v) + F.col(f"{v}_before") for v in values}).drop("slice", *[f"{v}_before" for v in values])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with the name of the prefix that ends there (``node``) and of the one before it (``above``)."""
    part = lambda seed: F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "turn_hash")).otherwise(0).cast("decimal(38,0)")
    rows = turns.withColumns({"a": part(1), "b": part(2)}).withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    rows = _running(rows, ["a", "b"])
    above = F.when(F.col("depth") > 0, F.concat_ws(",", F.col("a") - F.col("own_a"), F.col("b") - F.col("own_b")))
    return rows.select("conv_id", "depth", "length", "n_bytes", F.concat_ws(",", "a", "b").alias("node"), above.alias("above"))


def _end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ascending conv_ids that end at each node, joined by commas.

    Ids are joined by ranges first. The texts of a node then pass one by one through a running
    digest, so a node where very many conversations end needs no more memory than others.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in chain(batches, [None]):
            done = []
            for name, ids in zip(*(batch[c].to_pylist() for c in ("node", "ids"))) if batch else [(None, "")]:
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], ["node", "ends_sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        digests, "node string, ends_sha256 string")


def conversation_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (see ``with_shared_starts``).

    ``conv_id`` is the smallest conversation that starts with the prefix and ``depth`` its number
    of turns; the root (depth 0) stands for all conversations. ``saved_tokens`` is the text, in
    bytes, that sharing the turns of the subtree would save. ``ends_sha256`` sums up the
    conversations that end at the node. An empty table has no rows.
    """
    every = stored(_prefixes(turns), "prefixes")
    ends = every.where("depth = length").select("node", "conv_id", "depth")
    sequences = stored(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    kept = every.join(sequences.select("conv_id", "weight"), "conv_id")
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"), F.lit("0,0").alias("node"),
                    F.lit(None).cast("string").alias("above"))
    roots = kept.where("depth = 1").select("conv_id", "length", "weight", root.alias("root")).select("conv_id", "length", "weight", "root.*")
    kept = kept.unionByName(roots)
    inner = kept.where("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    kept = stored(kept.join(leaves, "conv_id", "left"), "paths")

    nodes = stored(kept.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"), F.min("n_bytes").alias("n_bytes"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")), "nodes")
    # Each node's saving is booked once, on the path of its smallest conversation, and summed up from the path's end.
    saving = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    paths = kept.select("conv_id", "depth", "node").join(saving, ["conv_id", "depth"], "left").fillna(0, ["saved_tokens"])
    saved = _running(paths, ["saved_tokens"], backwards=True).groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"))
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nothing = hashlib.sha256(b"").hexdigest()
    whole = (nodes.join(saved, "node").join(children, "node", "left").join(_end_lists(ends), "node", "left")
             .fillna(0, ["n_children"]).fillna(nothing, ["ends_sha256"]))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
