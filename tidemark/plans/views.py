"""Chart views: candles for export, moving average, candle colouring, markers and the
dashboard snapshot. All are computed on unrounded bars; only the export rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import joins
from tidemark.operators.bars import session_summary
from tidemark.operators.sliced import with_row_context


def ohlcv_export(bars: DataFrame, price_dp: int = 2, vol_dp: int = 4) -> DataFrame:
    """(sym, t, o, h, l, c, v): bar start in epoch ms, prices and volume rounded half to
    even on the decimal value."""
    return bars.select(
        "sym", F.unix_millis("bar").alias("t"),
        *[F.bround(c, price_dp).alias(a) for c, a in
          (("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"))],
        F.bround("vol", vol_dp).alias("v"))


SLICE_ROWS = 1 << 16


def _across_days(bars: DataFrame, context: int, slice_rows: int = SLICE_ROWS) -> tuple[DataFrame, Window]:
    rows = with_row_context(bars, ["sym"], ["day"], ["bar"], context, slice_rows)
    return rows, Window.partitionBy("sym", "_slice").orderBy("_pos")


def close_sma(bars: DataFrame, n: int = 14, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """sma = mean close of the current bar and the n-1 before it per symbol, across days;
    null for the first n-1 bars of the symbol."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    rows, w = _across_days(bars, n - 1, slice_rows)
    sma = F.when(F.col("_pos") >= F.lit(n - 1), F.avg("close").over(w.rowsBetween(1 - n, 0)))
    return rows.withColumn("sma", sma).where(~F.col("_ctx")).drop("_pos", "_slice", "_ctx")


def candle_direction(bars: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """plain_up = close >= open; hollow_up = close >= previous close (open on the
    symbol's first bar); filled = close < open."""
    rows, w = _across_days(bars, 1, slice_rows)
    prev = F.coalesce(F.lag("close").over(w), F.col("open"))
    out = rows.withColumns({
        "plain_up": F.col("close") >= F.col("open"),
        "hollow_up": F.col("close") >= prev,
        "filled": F.col("close") < F.col("open"),
    })
    return out.where(~F.col("_ctx")).drop("_pos", "_slice", "_ctx")


def chart_rows(bars: DataFrame, n: int = 14, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Bars with sma (as close_sma) and the candle flags (as candle_direction), computed
    in one pass: one numbering and one window over (sym, slice) ordered by position."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    rows, w = _across_days(bars, max(n - 1, 1), slice_rows)
    prev = F.coalesce(F.lag("close").over(w), F.col("open"))
    out = rows.withColumns({
        "sma": F.when(F.col("_pos") >= F.lit(n - 1), F.avg("close").over(w.rowsBetween(1 - n, 0))),
        "plain_up": F.col("close") >= F.col("open"),
        "hollow_up": F.col("close") >= prev,
        "filled": F.col("close") < F.col("open"),
    })
    return out.where(~F.col("_ctx")).drop("_pos", "_slice", "_ctx")


def dashboard_snapshot(bars: DataFrame, markers: DataFrame, n: int = 14) -> DataFrame:
    """Per (sym, bar): candles, sma, direction flags and the ascending ids of markers
    whose nearest bar (among these bars) is this one."""
    base = bars.select("sym", "day", "bar", "open", "high", "low", "close", "vol")
    flagged = chart_rows(base, n)
    nearest = joins.markers_nearest_bar(markers, base).where(F.col("bar").isNotNull())
    lists = nearest.groupBy("sym", "bar").agg(F.sort_array(F.collect_list("marker_id")).alias("markers"))
    out = flagged.join(lists, ["sym", "bar"], "left")
    return out.select("sym", "bar", "open", "high", "low", "close", "vol", "sma", "plain_up",
                      "hollow_up", "filled",
                      F.coalesce("markers", F.array().cast("array<bigint>")).alias("markers"))


def dashboard(bars: DataFrame, markers: DataFrame, n: int = 14) -> tuple[DataFrame, DataFrame]:
    """The dashboard snapshot and the per-symbol session summary over the same bars."""
    return dashboard_snapshot(bars, markers, n), session_summary(bars)
