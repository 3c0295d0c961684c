"""Streaming jobs over small landed folders: batches, carried state and restarts."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import quotes, trades
from tidemark.session import fresh_path
from tidemark.streaming import bar_stream

T0 = dt.datetime(2026, 7, 15, 12, 0, tzinfo=dt.timezone.utc)


class Landing:
    """A landing folder the test fills one batch file at a time, oldest first."""

    def __init__(self, numbered=False):
        self.numbered = numbered
        self.path = tempfile.mkdtemp(prefix="landing-")
        self.n = 0
        self.seq = 0

    def add(self, messages):
        rows = {"seq": [], "arrival": [], "topic": [], "payload": []}
        for topic, payload, when in messages:
            rows["seq"].append(self.seq)
            rows["arrival"].append(when)
            rows["topic"].append(topic)
            rows["payload"].append(json.dumps(payload))
            self.seq += 1
        table = pa.table({"seq": pa.array(rows["seq"], pa.int64()),
                          "arrival": pa.array(rows["arrival"], pa.timestamp("us", tz="UTC")),
                          "topic": pa.array(rows["topic"]), "payload": pa.array(rows["payload"])})
        if self.numbered:
            table = table.append_column("feed_batch", pa.array([self.n] * len(table), pa.int64()))
        name = os.path.join(self.path, f"batch-{self.n:05d}.parquet")
        pq.write_table(table, name)
        os.utime(name, (1_000_000 + self.n, 1_000_000 + self.n))
        self.n += 1


def trade(tid, when=T0, sym="AB"):
    # A normalised bus trade made up for the test.
    ms = int(when.timestamp() * 1000)
    return ("ticks/v/ab", {"venue": "v", "symbol": sym, "trade_id": tid, "price": 1.0, "qty": 1.0,
                           "event_ts": ms, "trade_ts": ms, "is_buyer_maker": False}, when)


def quote(uid, when=T0, sym="AB"):
    # A normalised bus quote made up for the test.
    return ("quotes/v/ab", {"venue": "v", "symbol": sym, "update_id": uid, "bid": 1.0, "bid_qty": 1.0,
                            "ask": 2.0, "ask_qty": 1.0, "recv_ts": int(when.timestamp() * 1000)}, when)


def floors(spark, trade_floor=None, quote_floor=None):
    return spark.createDataFrame([("AB", trade_floor, quote_floor)],
                                 "sym string, max_trade_id long, max_update_id long")


@pytest.mark.parametrize("kind, tick", [("trade", trade), ("quote", quote)])
def test_late_ticks_are_told_by_their_own_batch(spark, kind, tick):
    land = Landing(numbered=True)
    for tid, minute in ((1, 0), (2, 20), (3, 5), (4, 60)):  # the third comes after the watermark has passed 12:10
        land.add([tick(tid, T0 + dt.timedelta(minutes=minute))])
    bars = bar_stream.run_bar_stream(spark, land.path, fresh_path(spark, "b"), fresh_path(spark, "c"), kind, max_files_per_trigger=9)
    assert [r.bar.minute for r in bars.orderBy("bar").collect()] == [0, 20]


def test_live_trade_bars_emit_closed_minutes_only(spark):
    land = Landing()
    land.add([trade(1, T0), trade(2, T0 + dt.timedelta(seconds=30))])
    land.add([trade(3, T0 + dt.timedelta(minutes=20)), trade(1, T0)])
    bars = bar_stream.run_bar_stream(spark, land.path, fresh_path(spark, "b"), fresh_path(spark, "c"))
    rows = bars.collect()
    assert [(r.trades, r.vol) for r in rows] == [(2, 2.0)]


@pytest.mark.parametrize("kind, tick", [("trade", trade), ("quote", quote)])
def test_late_ticks_make_no_bar(spark, kind, tick):
    land, out, ck = Landing(), fresh_path(spark, "b"), fresh_path(spark, "c")
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    run = lambda: bar_stream.run_bar_stream(spark, land.path, out, ck, kind)
    for tid, minute in ((1, 0), (2, 20), (3, 5)):  # the third comes after the watermark has passed 12:10
        land.add([tick(tid, minutes(minute))])
    run()
    # A copy of the first tick with a later time, and one of the late tick, change nothing.
    land.add([tick(1, minutes(59)), tick(3, minutes(59)), tick(4, minutes(60))])
    assert [r.bar.minute for r in run().orderBy("bar").collect()] == [0, 20]
