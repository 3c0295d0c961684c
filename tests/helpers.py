"""Builders of small tick tables for tests."""

import datetime as dt

from tidemark.schemas import BAR, QUOTE, QUOTE_BAR, TRADE

UTC = dt.timezone.utc


def at(h=0, m=0, s=0, ms=0, day=dt.date(2026, 8, 13)):
    return dt.datetime(day.year, day.month, day.day, h, m, s, ms * 1000, tzinfo=UTC)


def trades(spark, rows):
    """rows: (time, sym, tradeID, price, qty, buyerMaker)"""
    return spark.createDataFrame(
        [(t, s, "v", i, p, q, t, m) for t, s, i, p, q, m in rows], TRADE)


def quotes(spark, rows):
    """rows: (time, sym, updateID, bid, bidSize, ask, askSize)"""
    return spark.createDataFrame(
        [(t, s, "v", u, b, bs, a, az) for t, s, u, b, bs, a, az in rows], QUOTE)


def stored(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


BAR_SCHEMA = BAR
QUOTE_BAR_SCHEMA = QUOTE_BAR
