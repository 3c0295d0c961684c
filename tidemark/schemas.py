"""Declared schemas of the stored tables and of the normalised feed records.

Schemas are fixed and declared once; every read passes one of these, so no job
infers types from data.
"""

from pyspark.sql import types as T

TRADE = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sym", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("tradeID", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("buyerMaker", T.BooleanType()),
])

QUOTE = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sym", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("updateID", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("bidSize", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("askSize", T.DoubleType()),
])

BAR = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sym", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("vol", T.DoubleType()),
    T.StructField("trades", T.LongType()),
    T.StructField("buyVol", T.DoubleType()),
    T.StructField("sellVol", T.DoubleType()),
    T.StructField("imbalance", T.DoubleType()),
])

QUOTE_BAR = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sym", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("bidSize", T.DoubleType()),
    T.StructField("askSize", T.DoubleType()),
])


def with_date(schema: T.StructType) -> T.StructType:
    """A stored-table schema: the row schema plus the ``date`` partition column."""
    return T.StructType(list(schema.fields) + [T.StructField("date", T.DateType())])


STORED = {
    "trades": with_date(TRADE),
    "quotes": with_date(QUOTE),
    "bars_1m": with_date(BAR),
    "quote_bars_1m": with_date(QUOTE_BAR),
}

# Landed raw inputs.
FEED_ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("raw", T.StringType()),
])

BUS_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ARCHIVE_FILE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sym", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ARCHIVE_CHECKSUM = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("checksum_text", T.StringType()),
])

HISTORY_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("sym", T.StringType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MARKER = T.StructType([
    T.StructField("marker_id", T.LongType()),
    T.StructField("sym", T.StringType()),
    T.StructField("at", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("side", T.StringType()),
])

INSTRUMENT = T.StructType([
    T.StructField("sym", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("status", T.StringType()),
])

RAW = {
    "feed_envelopes": FEED_ENVELOPE,
    "bus_messages": BUS_MESSAGE,
    "archive_files": ARCHIVE_FILE,
    "archive_checksums": ARCHIVE_CHECKSUM,
    "history_pages": HISTORY_PAGE,
    "markers": MARKER,
    "instruments": INSTRUMENT,
}

ALL_TABLES = {**STORED, **RAW}

# Normalised feed records (the bus payloads).
NORMALISED_TRADE = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("event_ts", T.LongType()),
    T.StructField("trade_ts", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
])

NORMALISED_QUOTE = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("bid_qty", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("ask_qty", T.DoubleType()),
    T.StructField("recv_ts", T.LongType()),
])
