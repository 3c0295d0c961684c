"""Bars: OHLCV and order-flow bars from trades, last-quote bars from quotes, coarser
bars from stored one-minute bars, daily figures, and the stored-or-raw choice.

Every bar is keyed by (sym, day, bar): ``day`` is the UTC date of the tick and ``bar``
the start of its bucket aligned to 2000-01-01 UTC. Days are never merged, so a bucket
that straddles midnight yields one row per day.

First and last values follow an explicit row order, never Spark's ``first``/``last``:
open and close are ``min_by``/``max_by`` over a decimal order key of (time, id), which
keeps hash aggregation with map-side partial aggregation, so only partial bars cross
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.quotes import with_quote_features
from tidemark.functions.timeexpr import bucket_start, check_width, order_key, utc_day
from tidemark.session import broadcast_if_small
from tidemark.operators.dedup import (unique_quotes_for_bars, unique_stored_bars,
                                      unique_stored_quote_bars, unique_trades_for_bars)

BAR_COLUMNS = ["sym", "day", "bar", "open", "high", "low", "close", "vwap", "vol",
               "trades", "buyVol", "sellVol", "imbalance"]
QUOTE_BAR_COLUMNS = ["sym", "day", "bar", "bid", "ask", "bidSize", "askSize",
                     "mid", "spread", "micro", "qimb"]


def _finish_trade_bars(agg: DataFrame) -> DataFrame:
    return agg.select(
        "sym", "day", "bar", "open", "high", "low", "close",
        F.try_divide(F.col("_pq"), F.col("vol")).alias("vwap"),
        "vol", "trades", "buyVol", "sellVol",
        F.try_divide(F.col("buyVol") - F.col("sellVol"), F.col("vol")).alias("imbalance"),
    )


def trade_bars(trades: DataFrame, width_s: float = 60, deduplicate: bool = True) -> DataFrame:
    """OHLCV, VWAP and order-flow bars per (sym, day, bar).

    open/close are the first/last price by (time, tradeID); vwap = sum(qty*price)/vol;
    buyVol sums qty of trades whose aggressor bought (``buyerMaker`` false), sellVol the
    rest; imbalance = (buyVol - sellVol)/vol. vwap and imbalance are null when vol is 0.
    Empty buckets give no row.
    """
    width_s = check_width(width_s)
    t = unique_trades_for_bars(trades) if deduplicate else trades
    qty, price, maker = F.col("qty"), F.col("price"), F.col("buyerMaker")
    ticks = t.select(
        "sym", utc_day("time").alias("day"), bucket_start("time", width_s).alias("bar"),
        order_key("time", "tradeID").alias("_k"), price, qty, maker)
    agg = ticks.groupBy("sym", "day", "bar").agg(
        F.min_by("price", "_k").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"),
        F.sum(qty * price).alias("_pq"),
        F.sum(qty).alias("vol"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.when(~maker, qty).otherwise(F.lit(0.0))).alias("buyVol"),
        F.sum(F.when(maker, qty).otherwise(F.lit(0.0))).alias("sellVol"),
    )
    return _finish_trade_bars(agg)


def quote_bars(quotes: DataFrame, width_s: float = 60, deduplicate: bool = True) -> DataFrame:
    """Last best bid/ask per (sym, day, bar), by (time, updateID), plus mid, spread,
    micro-price and queue imbalance. All four raw values come from the same quote:
    the order key is unique per quote after dedup."""
    width_s = check_width(width_s)
    q = unique_quotes_for_bars(quotes) if deduplicate else quotes
    ticks = q.select(
        "sym", utc_day("time").alias("day"), bucket_start("time", width_s).alias("bar"),
        order_key("time", "updateID").alias("_k"), "bid", "ask", "bidSize", "askSize")
    agg = ticks.groupBy("sym", "day", "bar").agg(
        *[F.max_by(c, "_k").alias(c) for c in ("bid", "ask", "bidSize", "askSize")])
    return with_quote_features(agg).select(*QUOTE_BAR_COLUMNS)


def rebucket_bars(bars_1m: DataFrame, width_s: float = 300, deduplicate: bool = True) -> DataFrame:
    """Coarsen stored one-minute trade bars: first open, max high, min low, last close,
    summed volumes and counts, vwap = sum(vol*vwap)/sum(vol), imbalance recomputed."""
    width_s = check_width(width_s)
    if width_s % 60:
        raise ValueError(f"stored one-minute bars rebucket only to multiples of 60 s, got {width_s}")
    b = unique_stored_bars(bars_1m) if deduplicate else bars_1m
    rows = b.select(
        "sym", utc_day("time").alias("day"), bucket_start("time", width_s).alias("bar"),
        F.unix_micros("time").alias("_k"), "open", "high", "low", "close", "vwap", "vol",
        "trades", "buyVol", "sellVol")
    agg = rows.groupBy("sym", "day", "bar").agg(
        F.min_by("open", "_k").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_k").alias("close"),
        F.sum(F.col("vol") * F.col("vwap")).alias("_pq"),
        F.sum("vol").alias("vol"),
        F.sum("trades").cast("long").alias("trades"),
        F.sum("buyVol").alias("buyVol"),
        F.sum("sellVol").alias("sellVol"),
    )
    return _finish_trade_bars(agg)


def rebucket_quote_bars(quote_bars_1m: DataFrame, width_s: float = 300,
                        deduplicate: bool = True) -> DataFrame:
    """Coarsen stored one-minute quote bars by taking the latest one in each bucket."""
    width_s = check_width(width_s)
    if width_s % 60:
        raise ValueError(f"stored one-minute bars rebucket only to multiples of 60 s, got {width_s}")
    q = unique_stored_quote_bars(quote_bars_1m) if deduplicate else quote_bars_1m
    rows = q.select(
        "sym", utc_day("time").alias("day"), bucket_start("time", width_s).alias("bar"),
        F.unix_micros("time").alias("_k"), "bid", "ask", "bidSize", "askSize")
    agg = rows.groupBy("sym", "day", "bar").agg(
        *[F.max_by(c, "_k").alias(c) for c in ("bid", "ask", "bidSize", "askSize")])
    return with_quote_features(agg).select(*QUOTE_BAR_COLUMNS)


def stored_quote_features(quote_bars_1m: DataFrame) -> DataFrame:
    """Every stored quote bar (one per (sym, time)) with mid, spread, micro and qimb."""
    q = unique_stored_quote_bars(quote_bars_1m)
    return with_quote_features(q.select("sym", "time", "bid", "ask", "bidSize", "askSize"))


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Quantity-weighted mean price, volume and trade count per (sym, UTC day)."""
    t = unique_trades_for_bars(trades)
    agg = t.groupBy("sym", utc_day("time").alias("day")).agg(
        F.sum(F.col("qty") * F.col("price")).alias("_pq"),
        F.sum("qty").alias("vol"),
        F.count(F.lit(1)).alias("trades"))
    return agg.select("sym", "day", F.try_divide(F.col("_pq"), F.col("vol")).alias("vwap"),
                      "vol", "trades")


def daily_counts(trades: DataFrame) -> DataFrame:
    """Stored rows, distinct ids and id range per (sym, stored date): the coverage check."""
    return trades.groupBy("sym", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tradeID").alias("distinct_ids"),
        F.min("tradeID").alias("min_id"),
        F.max("tradeID").alias("max_id"))


def covered_days(stored: DataFrame) -> DataFrame:
    """Distinct (sym, day) pairs, by UTC date of ``time``, present in a stored bar table.
    Reads two columns; copies of a bar do not change the set, so no dedup is needed."""
    return stored.select("sym", utc_day("time").alias("day")).distinct()


def bars_with_fallback(bars_1m: DataFrame, trades: DataFrame, width_s: float = 60) -> DataFrame:
    """Trade bars per (sym, day): rebucketed stored bars where the day is stored and the
    width is a multiple of 60 s, else bars built from raw trades. ``source`` says which;
    no (sym, day) mixes the two.

    Raw trades of covered days are removed before the bar aggregation, so the stored
    days cost only an anti join against the coverage set (one row per stored
    symbol-day), broadcast once its size is measured.
    """
    width_s = check_width(width_s)
    if width_s % 60:
        return trade_bars(trades, width_s).withColumn("source", F.lit("raw"))
    stored = unique_stored_bars(bars_1m)
    from_store = rebucket_bars(stored, width_s, deduplicate=False).withColumn("source", F.lit("stored"))
    covered = broadcast_if_small(covered_days(bars_1m))
    t = unique_trades_for_bars(trades)
    t = t.withColumn("day", utc_day("time")).join(covered, ["sym", "day"], "left_anti").drop("day")
    from_raw = trade_bars(t, width_s, deduplicate=False).withColumn("source", F.lit("raw"))
    return from_store.unionByName(from_raw)


def quote_bars_with_fallback(quote_bars_1m: DataFrame, quotes: DataFrame,
                             width_s: float = 60) -> DataFrame:
    """Quote bars per (sym, day): the latest stored one-minute quote bar per bucket where
    the day is stored (width a multiple of 60 s), else bars built from raw quotes."""
    width_s = check_width(width_s)
    if width_s % 60:
        return quote_bars(quotes, width_s).withColumn("source", F.lit("raw"))
    stored = unique_stored_quote_bars(quote_bars_1m)
    from_store = rebucket_quote_bars(stored, width_s, deduplicate=False).withColumn("source", F.lit("stored"))
    covered = broadcast_if_small(covered_days(quote_bars_1m))
    q = unique_quotes_for_bars(quotes)
    q = q.withColumn("day", utc_day("time")).join(covered, ["sym", "day"], "left_anti").drop("day")
    from_raw = quote_bars(q, width_s, deduplicate=False).withColumn("source", F.lit("raw"))
    return from_store.unionByName(from_raw)


def session_summary(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Per symbol over bars whose start lies in [start, end]: first open, last close,
    high, low, range, volume, change and change in percent, and the bar count."""
    b = bars
    if start is not None:
        b = b.where(F.col("bar") >= F.lit(start).cast("timestamp"))
    if end is not None:
        b = b.where(F.col("bar") <= F.lit(end).cast("timestamp"))
    k = F.unix_micros("bar")
    agg = b.groupBy("sym").agg(
        F.min_by("open", k).alias("open"),
        F.max_by("close", k).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("vol").alias("volume"),
        F.count(F.lit(1)).alias("bars"))
    chg = F.col("close") - F.col("open")
    return agg.select(
        "sym", "open", "close", "high", "low", (F.col("high") - F.col("low")).alias("range"),
        "volume", chg.alias("chg"),
        F.try_divide(F.lit(100.0) * chg, F.col("open")).alias("chgPct"), "bars")
