"""Ordered lookups that stay parallel when one key holds a large share of the rows.

A window partitioned by symbol alone puts every tick of a hot symbol into one task.
Here rows are partitioned by (key, slice), where a slice is a fixed range of the order
column (time or id). A small per-slice summary carries what earlier slices contribute
(the last matching row, or the running maximum) into the next slice, so each task sees
one slice plus a single seed row. Results equal those of the unsliced window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeexpr import floor_div

# Slice widths. Tick-level time keys use one minute of microseconds: a symbol holding
# a third of a year of 100 TB of ticks puts about 1.3 million rows into a one-minute
# slice, against about 76 million in a one-hour slice, while the per-slice seed table
# stays near one row per symbol-minute. Id keys use 2**20 ids, so a slice never holds
# more than about a million distinct ids.
MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
ID_SLICE = 1 << 20

_ID_OFFSET = "9223372036854775808"
_ID_SPAN = "100000000000000000000"


def _order_key(k: Column, o: Column) -> Column:
    """Decimal key sorting by (k, o) so the per-slice summary keeps hash aggregation."""
    return (k.cast("decimal(38,0)") * F.lit(_ID_SPAN).cast("decimal(38,0)")
            + (F.coalesce(o, F.lit(0)).cast("decimal(38,0)") + F.lit(_ID_OFFSET).cast("decimal(38,0)"))
            ).cast("decimal(38,0)")


def asof_match(left: DataFrame, right: DataFrame, by: Sequence[str], left_key: Column,
               right_key: Column, values: Sequence[str], right_tiebreak: Column | None = None,
               direction: str = "backward", slice_width: int = MINUTE_US,
               prefix: str = "") -> DataFrame:
    """As-of join: every left row gets ``values`` of one right row with the same ``by``.

    backward: the right row with the greatest (right_key, tiebreak) where
    right_key <= left_key. forward: the smallest (right_key, tiebreak) where
    right_key >= left_key. Equal keys match; there is no tolerance. Unmatched left rows
    get nulls. Keys are bigint expressions (epoch microseconds, ids, ...).

    Plan: one shuffle of left and right rows by (by, slice) with one sort, plus a
    summary of the right side per (by, slice) that seeds each slice with the last
    right row of earlier slices.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"direction must be backward or forward, got {direction!r}")
    by, values = list(by), list(values)
    sign = F.lit(1 if direction == "backward" else -1).cast("long")
    tiebreak = right_tiebreak if right_tiebreak is not None else F.lit(0).cast("long")
    r = right.select(
        *by,
        (right_key.cast("long") * sign).alias("_k"),
        F.lit(0).alias("_s"),
        (tiebreak.cast("long") * sign).alias("_o"),
        F.struct(*[F.col(v) for v in values]).alias("_v"))
    vtype = r.schema["_v"].dataType
    lcols = left.columns
    l = left.withColumns({
        "_k": left_key.cast("long") * sign,
        "_s": F.lit(1),
        "_o": F.lit(None).cast("long"),
        "_v": F.lit(None).cast(vtype),
    })
    l = l.withColumn("_slice", floor_div(F.col("_k"), slice_width))
    r = r.withColumn("_slice", floor_div(F.col("_k"), slice_width))

    okey = _order_key(F.col("_k"), F.col("_o"))
    summary = (r.groupBy(*by, "_slice")
               .agg(*[F.max_by(F.col("_v").getField(v), okey).alias(v) for v in values])
               .select(*by, "_slice", F.struct(*values).alias("_v"), F.lit(1).alias("_kind")))
    left_slices = (l.select(*by, "_slice").distinct()
                   .withColumns({"_v": F.lit(None).cast(vtype), "_kind": F.lit(0)}))
    before = Window.partitionBy(*by).orderBy("_slice", "_kind").rowsBetween(
        Window.unboundedPreceding, -1)
    seeds = (left_slices.unionByName(summary)
             .withColumn("_seed", F.last("_v", ignorenulls=True).over(before))
             .where((F.col("_kind") == 0) & F.col("_seed").isNotNull())
             .select(*by, "_slice",
                     (F.col("_slice") * F.lit(slice_width) - F.lit(1)).alias("_k"),
                     F.lit(-1).alias("_s"), F.lit(None).cast("long").alias("_o"),
                     F.col("_seed").alias("_v")))

    rows = l.unionByName(r, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    within = Window.partitionBy(*by, "_slice").orderBy("_k", "_s", "_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (rows.withColumn("_m", F.last("_v", ignorenulls=True).over(within))
               .where(F.col("_s") == 1))
    return matched.select(*lcols, *[F.col("_m").getField(v).alias(prefix + v) for v in values])


def max_before(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
               slice_width: int) -> DataFrame:
    """Adds ``out`` = the maximum of ``value`` over earlier rows (by ``order``, strictly
    before) with the same ``by``; null for the first row. ``order`` must be a bigint
    column with distinct values per ``by`` (an arrival sequence, a batch number)."""
    by = list(by)
    d = df.withColumn("_slice", floor_div(F.col(order), slice_width))
    per_slice = d.groupBy(*by, "_slice").agg(F.max(value).alias("_smax"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_slice.select(*by, "_slice", F.max("_smax").over(earlier).alias("_seed"))
    within = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_inner", F.max(value).over(within))
    d = d.join(seeds, [*by, "_slice"], "left")
    return d.withColumn(out, F.greatest("_seed", "_inner")).drop("_slice", "_seed", "_inner")


def number_rows(df: DataFrame, by: Sequence[str], part: Sequence[str], order: Sequence[str],
                out: str = "idx") -> DataFrame:
    """Adds ``out`` = 0, 1, ... per ``by`` in (``part``, ``order``) order, without a
    window over all rows of ``by``: rows are numbered within each (by, part) group and
    offset by the counts of earlier groups, taken from a small per-group summary.
    ``part`` is a coarse ordered column (a day), ``order`` orders rows within it."""
    by, part = list(by), list(part)
    counts = df.groupBy(*by, *part).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*by).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, *part,
                            F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*by, *part).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(inner))
    return (numbered.join(offsets, [*by, *part], "inner")
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast(T.LongType()))
            .drop("_off", "_rn"))


def with_row_context(df: DataFrame, by: Sequence[str], part: Sequence[str], order: Sequence[str],
                     context: int, slice_rows: int = 1 << 16) -> DataFrame:
    """Prepare a trailing window over the last ``context`` rows per ``by`` that runs
    across ``part`` boundaries (e.g. across days) without a window over all rows of
    ``by``.

    Rows are numbered per ``by`` (``_pos``), cut into slices of ``slice_rows``, and the
    last ``context`` rows of each slice are copied into the next slice with ``_ctx``
    set. A window partitioned by (by, ``_slice``) and ordered by ``_pos`` then sees
    every row's predecessors; drop the ``_ctx`` rows afterwards."""
    if context < 0 or context >= slice_rows:
        raise ValueError(f"context must be in [0, {slice_rows}), got {context}")
    n = number_rows(df, by, part, order, "_pos")
    n = n.withColumn("_slice", floor_div(F.col("_pos"), slice_rows))
    own = n.withColumn("_ctx", F.lit(False))
    if context == 0:
        return own
    carried = (n.where(F.pmod(F.col("_pos"), F.lit(slice_rows)) >= F.lit(slice_rows - context))
               .withColumn("_slice", F.col("_slice") + F.lit(1))
               .withColumn("_ctx", F.lit(True)))
    return own.unionByName(carried)


def running_sums(df: DataFrame, by: Sequence[str], part: Sequence[str], order: Sequence[str],
                 cols: Sequence[str], prefix: str = "total_") -> DataFrame:
    """Adds ``prefix + c`` = the sum of ``c`` over all rows up to and including this one
    per ``by`` in (part, order) order. Sums run within each (by, part) group and are
    offset by the totals of earlier groups from a small per-group summary, so no
    window spans all rows of ``by``."""
    by, part, cols = list(by), list(part), list(cols)
    totals = df.groupBy(*by, *part).agg(*[F.sum(c).alias(f"_g_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, *part, *[F.coalesce(F.sum(f"_g_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                          for c in cols])
    inner = Window.partitionBy(*by, *part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.select("*", *[F.sum(c).over(inner).alias(f"_i_{c}") for c in cols])
    out = out.join(offsets, [*by, *part], "inner") if by or part else out.crossJoin(offsets)
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).cast("long").alias(prefix + c)
                                     for c in cols])
