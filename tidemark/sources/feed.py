"""Decoding the live feeds.

Two landed feeds exist: raw exchange envelopes ``{"stream", "data"}`` (trades on
``<sym>@trade``, best bid/ask on ``<sym>@bookTicker``) and normalised ticks from the
message bus, on topics ``ticks/<venue>/<sym>`` and ``quotes/<venue>/<sym>``. Both are
decoded JVM-side through VARIANT, with rejects kept and labelled instead of raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonexpr as J
from tidemark.functions.timeexpr import epoch_ms, epoch_to_timestamp, utc_day

TRADE_KEYS = ("E", "s", "t", "p", "q", "T", "m")
QUOTE_KEYS = ("u", "s", "b", "B", "a", "A")


def _d(key: str) -> str:
    return f"$.data.{key}"


def batch_column(messages: DataFrame) -> list[str]:
    """The number of the feed's batch, kept where a stream brings it."""
    return [c for c in messages.columns if c == "feed_batch"]


def _envelope(envelopes: DataFrame) -> DataFrame:
    return J.with_parsed(envelopes, "raw", "_v").withColumn(
        "_ok", J.is_object(F.col("_v"), "$.data") & (J.json_type(F.col("_v"), "$.stream") == "STRING"))


def _trade_ok(v: Column, strict: bool) -> Column:
    ok = F.lit(True)
    for k in TRADE_KEYS:
        ok = ok & J.present(v, _d(k))
    ok = ok & J.integer(v, _d("t")).isNotNull()
    for k in ("E", "T"):
        ok = ok & J.integer(v, _d(k)).isNotNull() & J.is_time(v, _d(k))
    if strict:
        ok = ok & J.number(v, _d("p")).isNotNull() & J.number(v, _d("q")).isNotNull() \
            & J.boolean(v, _d("m")).isNotNull()
    return ok


def _quote_ok(v: Column) -> Column:
    ok = J.integer(v, _d("u")).isNotNull() & J.present(v, _d("s"))
    for k in ("b", "B", "a", "A"):
        ok = ok & J.number(v, _d(k)).isNotNull()
    return ok


def feed_demux(envelopes: DataFrame) -> DataFrame:
    """Split envelopes into trade and quote messages; other streams and malformed text
    are dropped. Resent envelopes stay (they carry their own seq). ``data_json`` is the
    data object as sent, minified, keys in their original order."""
    e = _envelope(envelopes)
    v, stream = F.col("_v"), J.text(F.col("_v"), "$.stream")
    kind = (F.when(stream.endswith("@trade") & _trade_ok(v, strict=False), F.lit("trade"))
            .when(stream.endswith("@bookTicker") & _quote_ok(v), F.lit("quote")))
    return (e.where(F.col("_ok"))
            .select("seq", "recv_ts", kind.alias("kind"), J.text(v, _d("s")).alias("symbol"),
                    F.get_json_object("raw", "$.data").alias("data_json"))
            .where(F.col("kind").isNotNull()))


def normalize_trades(envelopes: DataFrame) -> DataFrame:
    """Exchange trade messages to normalised trade records (prices as doubles, epochs in
    ms). Messages missing a key or with a badly typed value are dropped."""
    e = _envelope(envelopes)
    v, stream = F.col("_v"), J.text(F.col("_v"), "$.stream")
    keep = F.col("_ok") & stream.endswith("@trade") & _trade_ok(v, strict=True)
    return e.where(keep).select(
        "seq", *batch_column(e), "venue",
        J.text(v, _d("s")).alias("symbol"),
        J.integer(v, _d("t")).alias("trade_id"),
        J.number(v, _d("p")).alias("price"),
        J.number(v, _d("q")).alias("qty"),
        J.integer(v, _d("E")).alias("event_ts"),
        J.integer(v, _d("T")).alias("trade_ts"),
        J.boolean(v, _d("m")).alias("is_buyer_maker"))


def normalize_quotes(envelopes: DataFrame) -> DataFrame:
    """Exchange best bid/ask messages to normalised quote records stamped with the
    envelope's receive time in epoch ms (the message carries no timestamp)."""
    e = _envelope(envelopes)
    v, stream = F.col("_v"), J.text(F.col("_v"), "$.stream")
    keep = F.col("_ok") & stream.endswith("@bookTicker") & _quote_ok(v)
    return e.where(keep).select(
        "seq", *batch_column(e), "venue",
        J.text(v, _d("s")).alias("symbol"),
        J.integer(v, _d("u")).alias("update_id"),
        J.number(v, _d("b")).alias("bid"),
        J.number(v, _d("B")).alias("bid_qty"),
        J.number(v, _d("a")).alias("ask"),
        J.number(v, _d("A")).alias("ask_qty"),
        F.unix_millis("recv_ts").alias("recv_ts"))


def rejected_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes that yield neither a normalised trade nor a normalised quote, kept for
    inspection with a coarse reason."""
    e = _envelope(envelopes)
    v, stream = F.col("_v"), J.text(F.col("_v"), "$.stream")
    trade = stream.endswith("@trade") & _trade_ok(v, strict=True)
    quote = stream.endswith("@bookTicker") & _quote_ok(v)
    reason = (F.when(~F.col("_ok") | F.col("_ok").isNull(), F.lit("bad_json"))
              .when(~(stream.endswith("@trade") | stream.endswith("@bookTicker")), F.lit("other_stream"))
              .otherwise(F.lit("bad_fields")))
    return (e.where(~F.coalesce(F.col("_ok") & (trade | quote), F.lit(False)))
            .select("seq", "recv_ts", "venue", "raw", reason.alias("reason")))


# Required numeric fields of the normalised records, beside venue and symbol.
TRADE_NUMERIC = ("price", "qty", "event_ts", "trade_ts")
QUOTE_NUMERIC = ("bid", "bid_qty", "ask", "ask_qty", "recv_ts")


def _kinds(messages: DataFrame) -> DataFrame:
    return messages.withColumn("kind", F.when(F.col("topic").startswith("quotes/"), F.lit("quote")).otherwise(F.lit("trade")))


def _bus(messages: DataFrame) -> DataFrame:
    return J.with_parsed(_kinds(messages), "payload", "_v")


def _reason(v: Column, kind: Column) -> Column:
    def for_kind(fn, trade_path, quote_path):
        return F.when(kind == "quote", fn(v, quote_path)).otherwise(fn(v, trade_path))

    id_type = for_kind(J.json_type, "$.trade_id", "$.update_id")
    fields_ok = J.present(v, "$.venue") & J.present(v, "$.symbol")
    trade_ok, quote_ok = F.lit(True), F.lit(True)
    for f in TRADE_NUMERIC:
        trade_ok = trade_ok & (J.is_time(v, f"$.{f}") if f.endswith("_ts") else J.number(v, f"$.{f}").isNotNull())
    for f in QUOTE_NUMERIC:
        quote_ok = quote_ok & (J.is_time(v, f"$.{f}") if f.endswith("_ts") else J.number(v, f"$.{f}").isNotNull())
    fields_ok = fields_ok & F.when(kind == "quote", quote_ok).otherwise(trade_ok)
    return (F.when(~J.is_object(v, "$"), F.lit("bad_json"))
            .when(id_type.isNull() | (id_type == "VOID"), F.lit("missing_id"))
            .when(id_type != "BIGINT", F.lit("bad_id"))
            .when(~fields_ok, F.lit("missing_field")))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Accept or reject every bus message with the first reason that applies:
    bad_json, missing_id, bad_id (not an integer literal) or missing_field."""
    b = _kinds(messages).withColumn("_v", J.parse("payload"))
    v, kind = F.col("_v"), F.col("kind")
    ident = F.when(kind == "quote", J.integer(v, "$.update_id")).otherwise(J.integer(v, "$.trade_id"))
    reason = _reason(v, kind)
    return b.select("seq", "topic", "kind", ident.alias("id"), reason.alias("reason")) \
        .select("seq", "topic", "kind", "id", F.col("reason").isNull().alias("accepted"), "reason")


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected bus messages with their reason and original payload, for inspection."""
    b = _bus(messages)
    return (b.withColumn("reason", _reason(F.col("_v"), F.col("kind")))
            .where(F.col("reason").isNotNull())
            .select("seq", "arrival", "topic", "kind", "reason", "payload"))


def _accepted(messages: DataFrame, kind: str) -> DataFrame:
    prefix = "quotes/" if kind == "quote" else "ticks/"
    b = _bus(messages.where(F.col("topic").startswith(prefix)))
    return b.where(_reason(F.col("_v"), F.col("kind")).isNull())


def ticks_to_trades(messages: DataFrame) -> DataFrame:
    """Accepted bus trades as stored-trade rows; re-deliveries are kept (deduplication is
    a separate step). Epochs above 10**14 are microseconds."""
    b = _accepted(messages, "trade")
    v = F.col("_v")
    out = b.select(
        "seq", *batch_column(b),
        epoch_to_timestamp(J.number(v, "$.trade_ts")).alias("time"),
        J.text(v, "$.symbol").alias("sym"),
        J.text(v, "$.venue").alias("venue"),
        J.integer(v, "$.trade_id").alias("tradeID"),
        J.number(v, "$.price").alias("price"),
        J.number(v, "$.qty").alias("qty"),
        epoch_to_timestamp(J.number(v, "$.event_ts")).alias("eventTime"),
        J.boolean(v, "$.is_buyer_maker").alias("buyerMaker"))
    return out.withColumn("date", utc_day("time"))


def ticks_to_quotes(messages: DataFrame) -> DataFrame:
    """Accepted bus quotes as stored-quote rows timed by the collector's receive time."""
    b = _accepted(messages, "quote")
    v = F.col("_v")
    out = b.select(
        "seq", *batch_column(b),
        epoch_to_timestamp(J.number(v, "$.recv_ts")).alias("time"),
        J.text(v, "$.symbol").alias("sym"),
        J.text(v, "$.venue").alias("venue"),
        J.integer(v, "$.update_id").alias("updateID"),
        J.number(v, "$.bid").alias("bid"),
        J.number(v, "$.bid_qty").alias("bidSize"),
        J.number(v, "$.ask").alias("ask"),
        J.number(v, "$.ask_qty").alias("askSize"))
    return out.withColumn("date", utc_day("time"))


def recorder_messages(messages: DataFrame) -> DataFrame:
    """Every message on a ``ticks/`` topic, as the recorder reads it: ``usable`` if its payload
    is a JSON object with venue, symbol and an integer trade_id."""
    b = _bus(messages.where(F.col("topic").startswith("ticks/")))
    v = F.col("_v")
    read = b.select("seq", "arrival", "payload",
                    J.text(v, "$.venue").alias("venue"),
                    J.text(v, "$.symbol").alias("symbol"),
                    J.integer(v, "$.trade_id").alias("trade_id"),
                    epoch_ms(J.number(v, "$.trade_ts")).alias("trade_ts"),
                    J.is_object(v, "$").alias("_obj"))
    usable = F.col("_obj") & F.col("venue").isNotNull() & F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()
    return read.withColumn("usable", usable).drop("_obj")


def bus_trade_records(messages: DataFrame) -> DataFrame:
    """The trade messages that the recorder can use. Keeps the payload and trade_ts."""
    return recorder_messages(messages).where("usable").drop("usable")


def topic_fanout(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Normalised records as outbound messages: topic ``ticks/`` or ``quotes/`` +
    venue + '/' + lower-case symbol, value = the record as a JSON object."""
    t_fields = ["venue", "symbol", "trade_id", "price", "qty", "event_ts", "trade_ts", "is_buyer_maker"]
    q_fields = ["venue", "symbol", "update_id", "bid", "bid_qty", "ask", "ask_qty", "recv_ts"]

    def route(df, root, fields):
        return df.select(
            "seq",
            F.concat(F.lit(root), F.col("venue"), F.lit("/"), F.lower("symbol")).alias("topic"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))

    return route(trades, "ticks/", t_fields).unionByName(route(quotes, "quotes/", q_fields))


# Messages of one topic, by seq, that a single file of the outbound sink holds at most.
FILE_SPAN = 1 << 18


def write_outbound(messages: DataFrame, path: str) -> None:
    """Write outbound messages to the sink at ``path``: a folder per topic, in seq order within a file.

    A busy topic is split by ranges of seq over several writers. A task that runs again replaces
    its own files, so each message is there once."""
    part = F.floor(F.col("seq") / FILE_SPAN)
    (messages.repartition("topic", part).sortWithinPartitions("topic", "seq")
     .write.mode("errorifexists").partitionBy("topic").json(path))


def read_outbound(spark: SparkSession, path: str) -> DataFrame:
    """All messages of the sink at ``path``."""
    return spark.read.schema("seq long, topic string, value string").json(path).select("seq", "topic", "value")
