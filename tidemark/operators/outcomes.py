"""What happened after a trade or a bar: trading costs against later quotes, and barriers that later trades reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import bucket_start, order_key, utc_day
from tidemark.operators.dedup import unique_quotes_for_bars, unique_trades_for_bars
from tidemark.operators.sliced import asof_match
from tidemark.session import broadcast_if_small, materialize

MINUTE_US = 60_000_000


def trade_cost_report(trades: DataFrame, quotes: DataFrame, delay_s: int = 60) -> DataFrame:
    """Quoted, effective and realized spread and price impact per (sym, UTC day), relative to the mid.

    Each trade meets the latest quote at or before it, and the latest one ``delay_s`` seconds later.
    Means are weighted by quantity over trades for which both mids are above 0; they are null where
    no such trade has a quantity. Effective spread is realized spread plus price impact.
    """
    if delay_s < 0:
        raise ValueError(f"delay_s must not be negative, got {delay_s}")
    q = unique_quotes_for_bars(quotes).select("sym", F.unix_micros("time").alias("at"), "updateID", "bid", "ask")
    t = unique_trades_for_bars(trades).select("sym", "time", "price", "qty", "buyerMaker")
    for prefix, seconds in (("now_", 0), ("later_", int(delay_s))):
        t = asof_match(t, q, ["sym"], F.unix_micros("time") + F.lit(seconds * 1_000_000), F.col("at"), ["bid", "ask"],
                       right_tiebreak=F.col("updateID"), prefix=prefix)
    t = t.withColumns({"mid": (F.col("now_bid") + F.col("now_ask")) / 2, "later": (F.col("later_bid") + F.col("later_ask")) / 2})
    usable = F.coalesce((F.col("mid") > 0) & (F.col("later") > 0) & ~F.isnan("mid") & ~F.isnan("later"), F.lit(False))
    side = F.when(F.col("buyerMaker"), -2.0).otherwise(2.0)
    measures = {"quoted_spread": F.col("now_ask") - F.col("now_bid"), "effective_spread": side * (F.col("price") - F.col("mid")),
                "realized_spread": side * (F.col("price") - F.col("later")), "price_impact": side * (F.col("later") - F.col("mid"))}
    weight = F.sum(F.when(usable, F.col("qty")))
    return t.groupBy("sym", utc_day("time").alias("day")).agg(
        F.count("*").alias("trades"), F.count_if(usable).alias("matched"),
        *[F.try_divide(F.sum(F.when(usable, F.col("qty") * m / F.col("mid"))), weight).alias(name) for name, m in measures.items()])


def _real(price: Column) -> Column:
    """Whether a price is positive and finite."""
    return (price > 0) & (price < float("inf"))


def price_minutes(trades: DataFrame) -> DataFrame:
    """One row per symbol and minute with trades: its close, last trade time, range, last real price,
    and ``records``, the trades that set a new high or low of the minute.

    The first trade beyond a level always sets a record, so these few trades are enough to find it.
    """
    minute = ["sym", "day", "bar"]
    ticks = unique_trades_for_bars(trades).select(
        "sym", utc_day("time").alias("day"), bucket_start("time", 60).alias("bar"), "time", "tradeID", "price",
        F.when(_real(F.col("price")), F.col("price")).alias("real"), order_key("time", "tradeID").alias("place"))
    before = Window.partitionBy(*minute).orderBy("time", "tradeID").rowsBetween(Window.unboundedPreceding, -1)
    high, low = F.max("real").over(before), F.min("real").over(before)
    ticks = ticks.withColumn("record", F.col("real").isNotNull() & (high.isNull() | (F.col("real") > high) | (F.col("real") < low)))
    place = F.when(F.col("real").isNotNull(), F.col("place"))
    return ticks.groupBy(*minute).agg(
        F.max_by("price", "place").alias("close"), F.max("time").alias("latest"), F.max("real").alias("high"), F.min("real").alias("low"),
        F.max_by("time", place).alias("last_time"), F.max_by("real", place).alias("last_price"),
        F.sort_array(F.collect_list(F.when(F.col("record"), F.struct("time", "tradeID", "real")))).alias("records"))


def minutes_ahead(minutes: DataFrame, limit: int) -> DataFrame:
    """``minutes`` with ``ahead``: those of the symbol's next ``limit`` minutes that have a real price, in order.

    A symbol's minutes are cut into slices of a day or ``limit``, if that is longer. The first ``limit``
    minutes of a slice are copied to the one before, so that each row crosses the network once or twice,
    not once for every minute that looks ahead to it.
    """
    width = max(1440, limit)
    at = F.floor(F.unix_micros("bar") / F.lit(MINUTE_US)).cast("long")
    slice_of = lambda minute: F.floor(minute / F.lit(width)).cast("long")
    rows = minutes.where("sym is not null and bar is not null").withColumn("_at", at)
    own, before = slice_of(F.col("_at")), slice_of(F.col("_at") - F.lit(limit))
    rows = rows.withColumn("_slice", F.explode(F.array_distinct(F.array(own, before)))).withColumn("_own", F.col("_slice") == own)
    frame = Window.partitionBy("sym", "_slice").orderBy("_at").rangeBetween(1, limit)
    minute = F.struct(F.col("bar").alias("minute"), "high", "low", "last_time", "last_price")
    return rows.withColumn("ahead", F.collect_list(F.when(F.col("high").isNotNull(), minute)).over(frame)).where("_own").drop("_at", "_slice", "_own")


def barrier_labels(trades: DataFrame, barrier: float = 0.002, limit_minutes: int = 60) -> DataFrame:
    """Label every one-minute bar by the barrier that later trades reach first: 1 the upper, -1 the lower, 0 none in time.

    Trades count from the end of the bar for ``limit_minutes``, across midnight. ``ret`` is the log return from
    the bar's close to the exit. A label is null while no trade at or after the limit is known, or if the close
    isn't a positive number; further trades never change a known label. Bars meet the ranges of the minutes
    ahead, not their trades; only the minute in which a barrier falls is looked into.
    """
    if barrier < 0 or limit_minutes < 1:
        raise ValueError(f"need barrier >= 0 and limit_minutes >= 1, got {barrier} and {limit_minutes}")
    minutes = materialize(price_minutes(trades))

    def move(price: Column) -> Column:
        return F.log(price / F.col("close"))

    def later(count: Column) -> Column:
        return F.timestamp_micros(F.unix_micros("bar") + F.lit(MINUTE_US) * count.cast("long"))

    ahead = minutes_ahead(minutes.drop("records", "latest"), limit_minutes).where(_real(F.col("close")))
    beyond = F.filter("ahead", lambda m: (move(m["high"]) > barrier) | (move(m["low"]) < -barrier))
    last = F.try_element_at("ahead", F.lit(-1))
    found = ahead.select("sym", "bar", F.get(beyond, F.lit(0))["minute"].alias("minute"),
                         last["last_time"].alias("last_time"), last["last_price"].alias("last_price"))
    records = minutes.select("sym", F.col("bar").alias("minute"), "records")
    ends = broadcast_if_small(minutes.groupBy("sym").agg(F.max("latest").alias("latest")))
    rows = (minutes.select("sym", "day", "bar", "close").join(found, ["sym", "bar"], "left").join(records, ["sym", "minute"], "left")
            .join(ends, "sym"))
    rows = rows.withColumn("exit", F.filter("records", lambda r: F.abs(move(r["real"])) > barrier)[0])
    hit = F.col("exit").isNotNull()
    timed_out = _real(F.col("close")) & (F.col("latest") >= later(F.lit(limit_minutes + 1)))
    return rows.select(
        "sym", "day", "bar", "close",
        F.when(hit, F.signum(move(F.col("exit.real")))).when(timed_out, 0).cast("int").alias("label"),
        F.when(hit, F.col("exit.time")).when(timed_out, F.col("last_time")).alias("exit_time"),
        F.when(hit, move(F.col("exit.real"))).when(timed_out, F.coalesce(move(F.col("last_price")), F.lit(0.0))).alias("ret"))
