"""Deal rows into shards of exact sizes in a uniformly random order.

How many rows each input partition gives to each shard is drawn first, from the
distribution that a shuffle of all rows would have (multivariate hypergeometric). Then each
partition permutes its own rows and cuts them by these counts, and each shard permutes what
it got. Every row moves once, and no task sees more than a partition or a part of a shard.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

# Rows of a shard that one task orders, texts included; larger shards are ordered in several parts.
PART_ROWS = 100_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken at random from good and bad ones, are good.

    The chances are summed outwards from the likeliest count until they pass a random
    number, which takes about as many steps as the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    up = down = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    p_up = p_down = math.exp(choose(good, up) + choose(bad, draws - up) - choose(good + bad, draws))
    left = rng.random() - p_up
    likeliest = up
    while left >= 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left < 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left < 0:
                return down
    return likeliest


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition (of the given sizes) sends to each shard.

    Each line adds up to its partition and each column to its shard; shard sizes differ by
    one at most.
    """
    rng = random.Random(seed)
    total = sum(rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for n in rows:
        line, rest = [], sum(room)
        for k in range(shards):
            rest -= room[k]
            line.append(hypergeometric(rng, room[k], rest, n - sum(line)))
        room = [r - x for r, x in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (int from 0) and ``slot`` (long, gapless from 0 in each shard).

    Every assignment of rows to places is equally likely, whatever the rows hold: repeated
    rows, nulls and hot keys don't matter. Shard sizes differ by one at most; if there are
    fewer rows than shards, some are empty. The whole rows are written to the shared folder
    first, with their places, so that tasks which run again find the same ones; then each
    row is sent to its shard once. Rows are sorted, never held in a window's buffer, so long
    texts spill to disk. Columns named shard or slot are replaced.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row in it
    in_part = lambda spot: F.col(spot).bitwiseAND(F.lit((1 << 33) - 1))
    rows = stored(df.drop("shard", "slot").withColumn("__row", place)
                  .sortWithinPartitions(F.xxhash64("__row", F.lit(2 * seed)), "__row")
                  .withColumn("__spot", place).drop("__row"), "shards")
    rows = rows.withColumn("__part", F.shiftright("__spot", 33).cast("int"))
    sizes = sorted((r["__part"], r["count"]) for r in rows.groupBy("__part").count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [(part, [sum(line[:k + 1]) for k in range(shards)]) for (part, _), line in zip(sizes, matrix)]
    # One short line per input partition, however many rows there are.
    cuts = F.broadcast(spark.createDataFrame(ends, "__part int, __ends array<long>"))
    parts = max(1, math.ceil(sum(n for _, n in sizes) / shards / PART_ROWS))
    order = F.xxhash64("__spot", F.lit(2 * seed + 1))
    dealt = (rows.join(cuts, "__part")
             .withColumn("shard", F.size(F.filter("__ends", lambda end: end <= in_part("__spot"))))
             .withColumn("__share", F.pmod(order, F.lit(parts)).cast("int")).drop("__ends", "__part"))
    before = Window.partitionBy("shard").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "__share").count()
              .select("shard", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    return (dealt.repartitionById(shards * parts, F.col("shard") * parts + F.col("__share"))
            .sortWithinPartitions(order, "__spot").withColumn("__place", place)
            .join(F.broadcast(starts), ["shard", "__share"]).withColumn("slot", in_part("__place") + F.col("__start"))
            .select(*df.drop("shard", "slot").columns, "shard", "slot"))
