"""Derived quote measures: mid, spread, micro-price and queue imbalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mid(bid: Column, ask: Column) -> Column:
    return (bid + ask) / F.lit(2.0)


def spread(bid: Column, ask: Column) -> Column:
    return ask - bid


def micro_price(bid: Column, ask: Column, bid_size: Column, ask_size: Column) -> Column:
    """Size-weighted price leaning towards the thinner side; null on a zero denominator."""
    return F.try_divide(bid * ask_size + ask * bid_size, bid_size + ask_size)


def queue_imbalance(bid_size: Column, ask_size: Column) -> Column:
    """(bidSize - askSize) / (bidSize + askSize); null on a zero denominator."""
    return F.try_divide(bid_size - ask_size, bid_size + ask_size)


def with_quote_features(df: DataFrame) -> DataFrame:
    """Append mid, spread, micro and qimb computed from bid, ask, bidSize, askSize."""
    b, a, bs, az = F.col("bid"), F.col("ask"), F.col("bidSize"), F.col("askSize")
    return df.withColumns({
        "mid": mid(b, a),
        "spread": spread(b, a),
        "micro": micro_price(b, a, bs, az),
        "qimb": queue_imbalance(bs, az),
    })
