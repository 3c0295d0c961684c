"""Choosing one row among copies that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copy(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the copy that sorts first by ``order``, then by the other
    columns, so the choice is deterministic.

    This is one aggregation shuffled on the full key; a hot symbol does not form one
    group because the key includes the tick id.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                           for c in df.columns])


def unique_trades(trades: DataFrame) -> DataFrame:
    """One trade per (sym, tradeID); differing copies resolve to the first by
    (time, price, qty)."""
    return first_copy(trades, ["sym", "tradeID"], ["time", "price", "qty"])


def unique_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (sym, updateID); differing copies resolve to the earliest."""
    return first_copy(quotes, ["sym", "updateID"], ["time"])


def unique_stored_bars(bars: DataFrame) -> DataFrame:
    """One stored one-minute trade bar per (sym, time), first by (close, vol)."""
    return first_copy(bars, ["sym", "time"], ["close", "vol"])


def unique_stored_quote_bars(qbars: DataFrame) -> DataFrame:
    """One stored one-minute quote bar per (sym, time), first by (bid, ask, bidSize, askSize)."""
    return first_copy(qbars, ["sym", "time"], ["bid", "ask", "bidSize", "askSize"])


# The stored columns that bars and daily figures read.
TRADE_BAR_INPUT = ["time", "sym", "tradeID", "price", "qty", "buyerMaker"]
QUOTE_BAR_INPUT = ["time", "sym", "updateID", "bid", "bidSize", "ask", "askSize"]


def unique_trades_for_bars(trades: DataFrame) -> DataFrame:
    """One trade per (sym, tradeID) with only the columns bars read: the copy first by
    (time, price, qty), then buyerMaker.

    The scan reads six of the stored columns and the deduplication shuffle carries
    only them (venue, eventTime and date are about a third of a stored trade). The
    choice equals ``unique_trades`` whenever copies tied on (time, price, qty) agree
    on buyerMaker."""
    return first_copy(trades.select(*TRADE_BAR_INPUT), ["sym", "tradeID"], ["time", "price", "qty"])


def unique_quotes_for_bars(quotes: DataFrame) -> DataFrame:
    """One quote per (sym, updateID) with only the columns quote bars read: the
    earliest copy, then by (bid, bidSize, ask, askSize). venue and date are neither
    read nor shuffled."""
    return first_copy(quotes.select(*QUOTE_BAR_INPUT), ["sym", "updateID"], ["time"])
